SELECT pull_id, position, $fields FROM $paged_records WHERE is_complete
