"""SQL views that provide stable names for lake tables, whose files change with every release."""

from requestlake.plans.lake import Lake
from requestlake.reports.gold import GOLD_TABLES
from requestlake.storage.tables import Layer, Table

_SHARED_DATABASE_KEY = "shared_in"


def register_temp_views(lake: Lake) -> list[str]:
    """Register every live table as a temp view named `<layer>_<table>` and return the view names.

    The views are pinned to the current release. Call this again to pick up later releases.
    """
    view_names = []
    for layer in lake.layers():
        for name, table in layer.current().tables.items():
            view_names.append(f"{layer.folder.name}_{name}")
            table.read().createOrReplaceTempView(_quote_identifier(view_names[-1]))
    return view_names


def publish_gold_views(lake: Lake, database: str) -> None:
    """Publish a persistent view of each gold table in an existing catalog database.

    Dashboards can query these views without depending on this library. The database name is saved
    in the release metadata, and every job that publishes gold refreshes the views.
    """
    if not lake.spark.catalog.databaseExists(_quote_identifier(database)):
        raise ValueError(f"the catalog has no database {database!r}")
    lake.gold.publish({}, **{_SHARED_DATABASE_KEY: database})
    refresh_gold_views(lake)


def refresh_gold_views(lake: Lake) -> None:
    """Point any views set up by `publish_gold_views` at the live gold tables."""
    release = lake.gold.current()
    if database := release.notes.get(_SHARED_DATABASE_KEY):
        for name in filter(release.tables.get, GOLD_TABLES):
            query = _select_all_sql(lake.gold, release.tables[name])
            lake.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
            )


def _select_all_sql(layer: Layer, table: Table) -> str:
    if not table.paths:
        return f"SELECT inline(CAST(NULL AS array<struct<{table.schema.toDDL()}>>))"
    root = f"{layer.folder.path}/"
    folders = ",".join(path.removeprefix(root) for path in table.paths)
    return f"SELECT * FROM parquet.{_quote_identifier(f'{root}{{{folders}}}')}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
