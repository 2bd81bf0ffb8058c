"""Load staged CSV tables with declared or inferred column types."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.cells import evaluate_once
from materia.operators.column_types import (
    INFERRED_TYPES,
    Bit,
    ColumnType,
    Decimal,
    Number,
    Text,
    is_convertible,
    infer_types,
)
from materia.operators.combine import lookup_join, union_all
from materia.plans.staging.loading import materialize_by_table
from materia.sinks.warehouse import Schema
from materia.sources.staged import explode_file_cells, parse_files, extract_table_rows
from materia.workspace import run_concurrently, run_concurrently_by_key, stash

REJECTS_TABLE = "rxnorm_rejects"


@dataclass(frozen=True)
class TableSpec:
    """A table's column types and the `layout` columns used to range-partition and sort it."""

    name: str
    columns: dict[str, ColumnType]
    layout: tuple[str, ...]


# Column types and widths of the concept tables, in dependency order (parent tables first).
CONCEPT_TABLES = (
    TableSpec(
        "rxnorm_dim_ingredient",
        {
            "ingredient_rxcui": Text(20),
            "generic_name": Text(300),
            "atc_class": Text(60),
            "orphan_flag": Bit(),
            "specialty_flag": Bit(),
        },
        layout=("ingredient_rxcui",),
    ),
    TableSpec(
        "rxnorm_dim_product",
        {
            "product_rxcui": Text(20),
            "ingredient_rxcui": Text(20),
            "rx_tty": Text(120),
            "preferred_name": Text(300),
            "brand_name": Text(300),
            "generic_name": Text(300),
            "dosage_form": Text(300),
            "route": Text(120),
            "strength": Text(120),
        },
        layout=("ingredient_rxcui", "product_rxcui"),
    ),
    TableSpec(
        "rxnorm_dim_productpack",
        {
            "ingredient_rxcui": Text(20),
            "product_rxcui": Text(20),
            "ndc11": Text(11),
            "pack_size": Text(120),
            "uom": Text(120),
            "units_per_pack": Decimal(18, 4),
            "gtin": Text(120),
            "refrigerated_flag": Bit(),
            "is_current": Bit(),
        },
        layout=("product_rxcui", "is_current"),
    ),
)

_SOURCE_POSITION_COLUMNS = ("file_id", "row_no")


def _cast_columns(df: DataFrame, types: Mapping[str, ColumnType]) -> DataFrame:
    return df.select(
        *[dtype.convert(F.col(name)).alias(name) for name, dtype in types.items()]
    )


def _sql_types(types: Mapping[str, ColumnType]) -> dict[str, str]:
    return {name: dtype.sql for name, dtype in types.items()}


def _validate_row_types(files_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return a table's raw rows, with `misfits` listing the columns that fail type conversion."""
    raw_df = extract_table_rows(
        files_df,
        table.name,
        {name: name for name in table.columns},
        keep=_SOURCE_POSITION_COLUMNS,
    )
    invalid_columns = [
        F.when(F.isnotnull(name) & dtype.convert(F.col(name)).isNull(), name)
        for name, dtype in table.columns.items()
    ]
    return evaluate_once(raw_df, misfits=F.concat_ws(",", *invalid_columns))


def _range_partition_and_sort(df: DataFrame, table: TableSpec) -> DataFrame:
    """Range-partition, sort and cast rows so lookups can skip most files using file statistics.

    The source position is appended to the range key to spread a hot key across several files.
    """
    sorted_df = df.repartitionByRange(
        *table.layout, *_SOURCE_POSITION_COLUMNS
    ).sortWithinPartitions(*table.layout)
    return _cast_columns(sorted_df, table.columns)


def load_concept_tables(
    staged_df: DataFrame, target: Schema, append: bool = False
) -> None:
    """Load the three concept tables, parents first, routing invalid rows to the rejects table."""
    table_names = [table.name for table in CONCEPT_TABLES]
    staged_df = staged_df.filter(F.col("table_name").isin(table_names))
    missing_tables = set(table_names) - set(
        staged_df.agg(F.collect_set("table_name")).first()[0]
    )
    if missing_tables:
        raise FileNotFoundError(
            f"no staged file for {', '.join(sorted(missing_tables))}"
        )

    files_df = materialize_by_table(parse_files(staged_df))
    validated_tables = [
        (table, _validate_row_types(files_df, table)) for table in CONCEPT_TABLES
    ]
    is_valid = F.col("misfits") == ""
    rejects_df = union_all(
        df.filter(~is_valid).select(
            F.lit(table.name).alias("table_name"),
            *_SOURCE_POSITION_COLUMNS,
            "misfits",
            F.to_json(F.struct(*table.columns)).alias("record"),
        )
        for table, df in validated_tables
    )

    def load_in_order() -> None:
        for table, df in validated_tables:
            valid_df = _range_partition_and_sort(df.filter(is_valid), table)
            target.write(table.name, valid_df, append, _sql_types(table.columns))

    target.create()
    run_concurrently(
        staged_df.sparkSession,
        load_in_order,
        lambda: target.write(REJECTS_TABLE, rejects_df, append),
    )


def sanitize_identifiers(names: Iterable[str]) -> dict[str, str]:
    """Map each name to a unique identifier of lowercase letters, digits and underscores.

    Names that are already in sanitized form are left unchanged.
    """
    sanitized = {
        name: re.sub("[^a-z0-9]+", "_", name.lower()).strip("_") or "unnamed"
        for name in names
    }
    used_names = {name for name in sanitized if sanitized[name] == name}
    for name in sanitized:
        if sanitized[name] != name:
            while sanitized[name] in used_names:
                sanitized[name] += "_"
            used_names.add(sanitized[name])
    return sanitized


def _load_inferred(
    files_df: DataFrame,
    inferred_df: DataFrame,
    source_table: str,
    target: Schema,
    target_table: str,
) -> None:
    """Write one table using the column types that `infer_types` inferred for it."""
    table_types_df = inferred_df.filter(F.col("table_name") == source_table)
    columns = sorted(
        table_types_df.select("column_no", "column_name", "inferred_type").collect()
    )
    name_map = sanitize_identifiers(column.column_name for column in columns)
    types = {
        name_map[column.column_name]: INFERRED_TYPES[column.inferred_type]
        for column in columns
    }
    output_columns = {}
    for name, dtype in types.items():
        output_columns[name] = dtype.convert(F.col(name))
        if isinstance(dtype, Number):
            exact_name = f"{name}_exact"
            while exact_name in types or exact_name in output_columns:
                exact_name += "_"
            output_columns[exact_name] = F.col(name)
    typed_df = (
        extract_table_rows(files_df, source_table, name_map)
        .withColumns(output_columns)
        .select(*output_columns)
    )
    target.write(target_table, typed_df, types=_sql_types(types))


def _count_conversions(cells_df: DataFrame, inferred_df: DataFrame) -> DataFrame:
    inferred_df = inferred_df.select("table_name", "column_name", "inferred_type")
    value = F.col("cell_value")
    validated_df = evaluate_once(
        lookup_join(cells_df, inferred_df, ["table_name", "column_name"], "inner"),
        rejected=F.when(~is_convertible(value, F.col("inferred_type")), value),
    )
    return validated_df.groupBy(*inferred_df.columns).agg(
        F.count_if(value.isNull()).alias("nulls"),
        (F.count(value) - F.count("rejected")).alias("converted"),
        F.count("rejected").alias("rejected"),
        F.min("rejected").alias("first_rejected"),
    )


def load_inferred_tables(staged_df: DataFrame, target: Schema) -> DataFrame:
    """Overwrite each staged table's target using inferred types; return per-column conversion counts.

    Values that fail conversion load as null, so no rows are dropped. If a file has duplicate
    headers, all their cells are counted and the leftmost is stored. NUMERIC columns have unbounded
    precision, so they are stored as doubles with the original text in `<name>_exact`.
    """
    files_df = materialize_by_table(parse_files(staged_df))
    cells_df = explode_file_cells(files_df)
    inferred_df = stash(infer_types(cells_df), "inferred-types")
    target_tables = sanitize_identifiers(
        sorted(inferred_df.agg(F.collect_set("table_name")).first()[0])
    )

    def load_table(source_table: str) -> None:
        _load_inferred(
            files_df, inferred_df, source_table, target, target_tables[source_table]
        )

    target.create()
    run_concurrently_by_key(staged_df.sparkSession, load_table, target_tables)
    return _count_conversions(cells_df, inferred_df)
