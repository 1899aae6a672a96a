"""Exceptions raised explicitly by jobs. None of them leaves a live table partially updated."""


class QualityError(Exception):
    """A data quality check failed."""


class EmptyBatchError(QualityError):
    """A load found no records, which usually indicates a problem with the upstream extract."""


class DuplicateKeysError(QualityError):
    """A candidate table has null or duplicate keys."""

    def __init__(self, total_rows: int, distinct_ids: int):
        super().__init__(
            f"candidate has {total_rows} rows but {distinct_ids} distinct keys"
        )
        self.total_rows = total_rows
        self.distinct_ids = distinct_ids


class UnparseableValuesError(QualityError):
    """A strict build found dates or coordinates that cannot be parsed."""


class AmbiguousMatchError(QualityError):
    """Multiple source rows matched the same target row in a merge."""


class ConcurrentModificationError(Exception):
    """Another job modified the layer concurrently. It is safe to retry."""


class PageFetchError(Exception):
    """A source page could not be fetched, so the read would be incomplete."""


class StepFailedError(Exception):
    """A step of the daily run failed. The original exception is chained as the cause."""

    def __init__(self, step: str):
        super().__init__(
            f"step '{step}' failed; run the same day again to resume from it"
        )
        self.step = step
