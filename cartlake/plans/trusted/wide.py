"""The wide table: carts joined to client, campaign, article, payment method and both states."""

from collections import Counter
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.names import quoted
from cartlake.operators.frames import literal_rows
from cartlake.operators.nulls import NULL_LIMIT_PCT
from cartlake.operators.sizing import fits_broadcast
from cartlake.operators.skew import KeyHistogram
from cartlake.operators.star import (
    join_dimension,
    resolve_column_names,
    prune_dimension,
)
from cartlake.plans.trusted.cleaning import (
    DATE_COLUMN_MARKER,
    LABEL_COLUMNS,
    COLUMN_RENAMES,
    clean_rows,
    clean_tables,
    normalize_carts,
    prune_columns,
)
from cartlake.registry import job
from cartlake.sources.catalog import (
    ARTICLES,
    CARTS,
    CLIENTS,
    DIMENSIONS,
    RELATIONS,
    SOURCE_TABLES,
    Table,
    get_relation,
)
from cartlake.sources.scratch import resolve_output_dir
from cartlake.sources.tables import Tables, read_tables

# Columns that are always present in the wide table; optional columns depend on the data.
CORE_COLUMNS = """
    id id_cliente id_campania id_articulo_ppal id_fpago estado estado_pago fecha email provincia
    courier monto monto_dls cantidad id_shcli nombre apellido sexo id_shcam campania id_shart
    nombre_shart rubro id_shfp formapago id_shest estado_shest id_shestp estado_shestp
""".split()


def join_dimensions(
    carts: DataFrame, dimensions: Tables, census: DataFrame, has_copies: bool = False
) -> DataFrame:
    """Join the six cleaned dimensions to normalized carts.

    `census` has the same join keys as `carts` and is cheap to scan. One pass over it detects the
    skewed keys of all dimensions that are too large to broadcast. If `has_copies` is set, the first
    join also deduplicates `carts`, which avoids a separate shuffle. The shuffle partition count
    scales with the number of carts, so per-task memory does not grow with the table.
    """
    shuffle_keys = (
        [r.key] for r in RELATIONS if not fits_broadcast(dimensions[r.table])
    )
    histogram = KeyHistogram(
        census, chain(shuffle_keys, [["id"]] if has_copies else []), wide=True
    )
    for relation in RELATIONS:
        carts = join_dimension(
            carts,
            dimensions[relation.table],
            relation.key,
            relation.suffix,
            relation.fills,
            census=histogram,
            once_per="id" if has_copies and relation is RELATIONS[0] else None,
        )
    return carts


def join_dimensions_for_batch(
    carts: DataFrame, dimensions: Tables, batch: DataFrame
) -> DataFrame:
    """Like `join_dimensions`, for carts from a single delivery or micro-batch.

    For a small `batch`, each large dimension is scanned but not shuffled.
    """
    pruned_dims = {
        r.table: prune_dimension(dimensions[r.table], batch, r.key) for r in RELATIONS
    }
    return join_dimensions(carts, pruned_dims, census=batch)


def join_tables(tables: Tables, has_copies: bool) -> DataFrame:
    """Build the wide table from the seven tables returned by `prune_columns`."""
    dimensions = {table: clean_rows(table, tables[table]) for table in DIMENSIONS}
    return join_dimensions(
        normalize_carts(tables[CARTS]), dimensions, tables[CARTS], has_copies
    )


def build_wide_table(
    raw_tables: Tables, keyed_carts: bool = True, null_limit_pct: float = NULL_LIMIT_PCT
) -> DataFrame:
    """Clean and join the seven raw tables; fail if a dimension join would fan out carts.

    Pass `keyed_carts=False` if distinct carts may share an id, as in raw text exports.
    """
    return join_tables(
        prune_columns(raw_tables, keyed_carts, null_limit_pct), has_copies=keyed_carts
    )


def align_to_wide_schema(wide_df: DataFrame, pruned_tables: Tables) -> DataFrame:
    """Align the wide table built from `pruned_tables` to a fixed schema.

    Pruned optional columns are restored as nulls. An optional dimension column whose name appears
    in several tables always gets its dimension's suffix, even if it was stored without one.
    """
    name_counts = Counter(
        name for table in SOURCE_TABLES for name in table.core | table.optional
    )
    stored_names = {
        (CARTS, name.lower()): name
        for name in clean_rows(CARTS, pruned_tables[CARTS]).columns
    }
    for relation in RELATIONS:
        dim_columns = clean_rows(relation.table, pruned_tables[relation.table]).columns
        added = resolve_column_names(
            list(stored_names.values()), dim_columns, relation.suffix, relation.fills
        ).added
        stored_names |= {
            (relation.table, source.lower()): name for name, source in added.items()
        }

    def build_optional_expr(table: Table, name: str, data_type: str) -> str:
        value = (
            quoted(stored_names[table, name])
            if (table, name) in stored_names
            else "NULL"
        )
        suffix = (
            get_relation(table).suffix
            if table is not CARTS and name_counts[name] > 1
            else ""
        )
        output_type = "date" if DATE_COLUMN_MARKER in name else data_type
        return f"try_cast({value} AS {output_type}) AS {name}{suffix}"

    tables = (CARTS, CLIENTS, ARTICLES, *LABEL_COLUMNS)
    optional_exprs = (
        build_optional_expr(table, *column)
        for table in tables
        for column in table.optional.items()
    )
    return wide_df.selectExpr(*CORE_COLUMNS, *optional_exprs)


def store_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_limit_pct: float = NULL_LIMIT_PCT,
) -> str:
    """Build the wide table from `data_dir`, overwrite any previous output and return its path."""
    path = resolve_output_dir(spark, output_dir, "trusted")
    wide_df = build_wide_table(
        read_tables(spark, data_dir), null_limit_pct=null_limit_pct
    )
    wide_df.write.mode("overwrite").parquet(path)
    return path


@job
def raw_to_trusted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_limit_pct: float = NULL_LIMIT_PCT,
) -> DataFrame:
    """Build the wide table, write it as Parquet and read back its core columns.

    An optional column that is null in at least `null_limit_pct` percent of its rows is dropped.
    """
    path = store_wide_table(spark, data_dir, output_dir, null_limit_pct)
    return spark.read.parquet(path).select(*CORE_COLUMNS)


def _get_source_column_name(table: Table, cleaned_name: str) -> str:
    return {new: old for old, new in COLUMN_RENAMES.get(table, {}).items()}.get(
        cleaned_name, cleaned_name
    )


@job
def trusted_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each wide table column retained for the current data."""
    columns_by_table = {
        t: df.columns for t, df in clean_tables(read_tables(spark, data_dir)).items()
    }

    def build_entry(table: Table, name: str) -> dict[str, str]:
        return {
            "tabla": table.name,
            "source_column": _get_source_column_name(table, name),
        }

    lineage = {name: build_entry(CARTS, name) for name in columns_by_table[CARTS]}
    for relation in RELATIONS:
        table = relation.table
        added, filled = resolve_column_names(
            list(lineage), columns_by_table[table], relation.suffix, relation.fills
        )
        lineage |= {
            name: build_entry(table, dim_column) for name, dim_column in added.items()
        }
        for name, dim_column in filled.items():
            lineage[name]["filled_from"] = _get_source_column_name(table, dim_column)
    numbered = enumerate(lineage.items(), 1)
    return literal_rows(
        spark,
        (
            {"column_no": number, "column_name": name} | entry
            for number, (name, entry) in numbered
        ),
        "column_no int, column_name string, tabla string, source_column string, filled_from string",
    )
