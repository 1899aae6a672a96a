SELECT * FROM $build_silver WHERE ward != 'Unknown'
