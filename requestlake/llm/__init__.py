"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have an integer `doc_id` and a `text`; pages have an integer `page_id`, a `url` and
  `html`. Operators return one row per input row unless documented otherwise, so duplicate rows
  get identical results and empty input produces empty output.
- When input columns are passed through, an output column overwrites any with the same name.
- Texts and tables are processed in full, and results do not depend on partitioning.
- Intermediate tables are written under `spark.checkpoint.dir` to tolerate executor loss.
"""
