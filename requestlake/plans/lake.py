"""Directory layout of a deployment under its root folder."""

from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from requestlake.schema import RECORD_SCHEMA, extend_schema
from requestlake.sources.landing import LandingFolder
from requestlake.storage.location import Location
from requestlake.storage.tables import Layer, Table

# Name of the main table in both bronze and silver.
REQUESTS = "service_requests"


class Lake:
    """Stateless accessor for the input and output locations of all jobs.

    Bronze stores the standard record fields plus any additional, possibly nested, `schema` fields.
    Schema evolution is additive: once a merge has published a field, it needn't be specified again.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType = RECORD_SCHEMA
    ):
        self.spark = spark
        self._schema = extend_schema(RECORD_SCHEMA, schema)
        self.root = Location.of(spark, root)
        self.landing = LandingFolder(self.root)
        self.bronze = Layer(self.root / "bronze")
        self.silver = Layer(self.root / "silver")
        self.gold = Layer(self.root / "gold")
        self.analyses = Layer(self.root / "analyses")
        self.rejects = Layer(self.root / "rejects")

    def raw_table(self) -> Table:
        """Return the bronze requests table (empty if missing), extended with the configured fields."""
        table = self.bronze.table(REQUESTS, if_missing=self._schema)
        return replace(table, schema=extend_schema(table.schema, self._schema))

    def report(self, day: date) -> Layer:
        return Layer(self.root / "reports" / day.isoformat())

    def journal(self, day: date) -> Location:
        return self.root / "runs" / day.isoformat()

    def stream(self, name: str) -> Layer:
        """Return the layer that stores a streaming job's tables and checkpoint."""
        return Layer(self.root / "streams" / name)

    def layers(self) -> list[Layer]:
        """Return the layers whose tables are regularly republished."""
        streams = map(Layer, (self.root / "streams").children("*"))
        return [
            self.bronze,
            self.silver,
            self.gold,
            self.analyses,
            self.rejects,
            *streams,
        ]
