"""Column-level shaping of record tables: select, rename, case folding, filters, defaults,
casts, constants and schema conformance.

Record tables arrive with columns that may be missing, blank or typed as text; these
helpers turn a declared field list into one ``select``/``where`` that Catalyst can push
into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record-app field types whose values are computed by the app and cannot be written.
COMPUTED_FIELD_TYPES = ("equation", "concatenation", "auto_increment")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in the listed order; absent ones are ignored."""
    have = set(df.columns)
    return df.select(*[c for c in columns if c in have])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by map; unmapped columns pass through."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def fold_column_case(df: DataFrame, upper: bool = False, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Lower- (or upper-) case every column name, leaving ``keep`` as is; reject collisions."""
    names = [c if c in keep else (c.upper() if upper else c.lower()) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"case folding makes duplicate column names: {names}")
    return df.toDF(*names)


def _non_empty(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c != ""
    if isinstance(dtype, T.NumericType):
        return c != 0
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.size(c) > 0
    return F.lit(True)


def filter_present(df: DataFrame, column: str, non_empty: bool = False) -> DataFrame:
    """Rows where ``column`` is set; with ``non_empty`` also not blank, zero or an empty list."""
    c = F.col(column)
    cond = c.isNotNull()
    if non_empty:
        cond = cond & _non_empty(c, df.schema[column].dataType)
    return df.where(cond)


def filter_in(df: DataFrame, allowed: Mapping[str, Sequence]) -> DataFrame:
    """Rows whose value is in the allowed list, for every listed column (AND)."""
    cond = F.lit(True)
    for column, values in allowed.items():
        cond = cond & F.col(column).isin(*values)
    return df.where(cond)


def rules_condition(rules: Sequence[Mapping], match: str = "and") -> Column:
    """One condition from ``{field, operator, value}`` rules with operators ``is``,
    ``is not``, ``is blank`` and ``is not blank``, combined with AND or OR."""
    parts = []
    for r in rules:
        c, op = F.col(r["field"]), r["operator"]
        if op == "is":
            parts.append(c == F.lit(r["value"]))
        elif op == "is not":
            parts.append(~c.eqNullSafe(F.lit(r["value"])))
        elif op == "is blank":
            parts.append(c.isNull() | (c.cast("string") == ""))
        elif op == "is not blank":
            parts.append(c.isNotNull() & (c.cast("string") != ""))
        else:
            raise ValueError(f"unknown rule operator {op!r}")
    if not parts:
        return F.lit(True)
    out = parts[0]
    for p in parts[1:]:
        out = (out & p) if match == "and" else (out | p)
    return out


def filter_rules(df: DataFrame, rules: Sequence[Mapping], match: str = "and") -> DataFrame:
    return df.where(rules_condition(rules, match))


def filter_modified_since(df: DataFrame, column: str, cursor, replace: bool = False) -> DataFrame:
    """Rows modified at or after the cursor (inclusive); no cursor or replace mode means all."""
    if replace or cursor is None:
        return df
    return df.where(F.col(column) >= F.lit(cursor))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULLs of existing columns and add absent columns with the default value."""
    cols = {}
    for name, value in defaults.items():
        cols[name] = F.coalesce(F.col(name), F.lit(value)) if name in df.columns else F.lit(value)
    return df.withColumns(cols)


def cast_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Declared columns cast to their types (NULL when a value does not convert); others dropped."""
    return df.select(*[(F.col(n).try_cast(t) if n in df.columns else F.lit(None).cast(t)).alias(n)
                       for n, t in fields.items()])


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()})


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Empty text becomes NULL in string columns; 0, false and white space stay."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = [c for c in (columns or strings) if c in strings]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in targets})


def project_writable(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Drop computed fields and reduce relationship lists (``array<struct<id>>``) to id lists.

    ``fields`` lists ``(column, field type)`` of the record app's metadata.
    """
    computed = {name for name, kind in fields if kind in COMPUTED_FIELD_TYPES}
    out = []
    for f in df.schema.fields:
        if f.name in computed:
            continue
        dt = f.dataType
        if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType) \
                and "id" in dt.elementType.fieldNames():
            out.append(F.transform(F.col(f.name), lambda x: x["id"]).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def conform_to_schema(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Exactly the listed columns, in order; missing ones are typed NULLs."""
    return df.select(*[(F.col(n).cast(t) if n in df.columns else F.lit(None).cast(t)).alias(n) for n, t in schema])


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of sources with different columns; absent columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stringify_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns as text: scalars cast, nested values as JSON."""
    out = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            out.append(F.col(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*out)


def concat_key(columns: Sequence[str], sep: str = "_") -> Column:
    """Key text of several columns; a NULL part is written as empty text (never skipped)."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def map_values(column: str, mapping: Mapping[str, object]) -> Column:
    """Look a value up in a fixed map; values not in it give NULL."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), F.col(column))


def first_choice(column: str) -> Column:
    """Text holding ``choice_values`` JSON gives its first choice; other text is kept."""
    c = F.col(column)
    return F.when(c.contains("choice_values"), F.get_json_object(c, "$.choice_values[0]")).otherwise(c)


def connection_ids(column: str) -> Column:
    """Record ids from an HTML span list (``<span class="ID">``) or a bare id, as an array."""
    c = F.col(column)
    spans = F.regexp_extract_all(c, F.lit(r'<span class="([0-9a-f]{24})"'), 1)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")) \
        .when(F.size(spans) > 0, spans).otherwise(F.array(c))


def explode_child_records(parents: DataFrame, parent_key: str, children: str, child_alias: str = "child") -> DataFrame:
    """One row per nested child struct, carrying its parent's key."""
    return parents.select(parent_key, F.inline(F.col(children)))


def strip_geocoding(df: DataFrame, column: str, keep: Sequence[str] = ("latitude", "longitude")) -> DataFrame:
    """Keep only ``keep`` fields of a location struct, dropping what a portal adds to it
    (such as a geocoded address), so a diff compares coordinates alone."""
    fields = df.schema[column].dataType.fieldNames()
    extra = [f for f in fields if f not in keep]
    return df.withColumn(column, F.col(column).dropFields(*extra)) if extra else df
