"""SQL views that expose the warehouse tables under stable names.

Views are not tied to one version's folders. Each query reads the latest version file and uses it to
prune the table's folders, so it sees all committed writes from any job and no uncommitted ones.
"""

from collections.abc import Iterable

from paystrata.plans.warehouse import Warehouse
from paystrata.sources.table import VERSION_OF_ROW, Table

SCHEMA_WRITE = "write=v00000000-schema"
FOLDER_LISTS = "folders array<string>, patches array<string>"


def _write_schema_file(table: Table) -> None:
    """Write a zero-row Parquet file so that a view can infer the schema even when the table is empty."""
    partition_dirs = [
        f"{column}=0" for column in ("block", *table.layout.partition_columns)
    ]
    folder = table.data / "/".join([SCHEMA_WRITE, *partition_dirs])
    table.read([]).select(*table.layout.schema.names).write.mode("ignore").parquet(
        str(folder)
    )


def _build_view_query(table: Table) -> str:
    """Build the view's SQL. Version files come first so that they are listed before the data files they reference."""
    layout = table.layout
    folder_expr = " || '/' || ".join(
        f"'{column}=' || {column}"
        for column in ("write", "block", *layout.partition_columns)
    )

    def build_subquery(folders_field: str) -> str:
        return f"(SELECT * FROM stored WHERE array_contains((SELECT state.{folders_field} FROM published), {folder_expr}))"

    join_condition = " AND ".join(
        f"live.{name} <=> patch.{name}" for name in layout.key
    )
    anti_join_sql = f"ANTI JOIN {build_subquery('patches')} AS patch ON {join_condition} AND live.written_for < patch.written_for"
    select_sql = f"SELECT {', '.join(layout.stored_schema.names)} FROM {build_subquery('folders')} AS live"
    if layout.key:
        # Only folders older than the last patch take part in the join, so an unpatched table is never shuffled.
        last_write_sql = "SELECT substring_index(array_max(state.patches), 'write=', -1) AS write FROM published"
        last_patch_sql = (
            f"(SELECT coalesce({VERSION_OF_ROW}, '') FROM ({last_write_sql}))"
        )
        select_sql = f"""{select_sql} WHERE live.written_for >= {last_patch_sql}
        UNION ALL {select_sql} {anti_join_sql} WHERE live.written_for < {last_patch_sql}"""
    return f"""
        WITH published AS (
            SELECT from_json(max_by(value, _metadata.file_name), '{FOLDER_LISTS}') AS state FROM text.`{table.versions}`
        ),
        stored AS (SELECT *, {VERSION_OF_ROW} AS written_for FROM parquet.`{table.data}`)
        {select_sql}"""


def publish_views(
    warehouse: Warehouse, tables: Iterable[Table], prefix: str = ""
) -> None:
    """Give each table a catalog view such as ``mart.client_stats``. Once is enough: the views stay current.

    ``prefix`` goes before each schema's name, for catalogs that several warehouses share.
    """
    for table in tables:
        layer, _, name = table.layout.name.partition(".")
        _write_schema_file(table)
        warehouse.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION '{warehouse.root}/catalog/{layer}'"
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {prefix}{layer}.{name} AS {_build_view_query(table)}"
        )
