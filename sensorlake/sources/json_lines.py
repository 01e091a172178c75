"""Parsing raw JSON Lines into the declared landing schemas, with a quarantine.

Each raw line is classified by JVM-side expressions only (no Python per
row), so parsing runs inside whole-stage code generation and scales with the
number of tasks:

* ``blank``: empty or white space only; skipped.
* ``bad``: not a JSON object (``not_json``), two keys equal ignoring case
  (``duplicate_key``), or a declared column given a value of another type
  (``wrong_type``); the line goes to the quarantine.
* ``good``: one typed row of the declared schema.

Keys match declared columns ignoring case; other keys (dotted ones included)
are ignored; a missing key or JSON null gives null. String columns take JSON
strings, escapes decoded. Integer columns take JSON integers or text of an
optional minus and digits within the column's width. Float columns take JSON
numbers or numeric text, rounded once to the nearest 32-bit float from the
number's decimal text.

The line is parsed once into a ``VARIANT`` (``try_parse_json``); key lists
come from ``json_object_keys``, which also sees exact duplicate keys that the
variant parser rejects.

The rules are SQL expressions, so that the same text serves DataFrames and
the catalog's landing views.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas

STATUS = "_status"
REASON = "reason"

# Text accepted for integer columns, and for float columns.
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A JSON object spans the whole line: it starts with '{' and ends with '}'.
OBJECT_SPAN = r"^\s*[{][\s\S]*[}]\s*$"

# Columns to add together, by name: SQL expressions over the columns before them.
Step = dict[str, str]


def _col_names(i: int) -> tuple[str, str, str]:
    return f"__v{i}", f"__t{i}", f"__s{i}"


def _typed(i: int, field: T.StructField, null_texts: tuple[str, ...] = ()) -> tuple[str, str]:
    """SQL of (value, whether it is valid) of one declared column from its staged variant, type and text.

    Texts in ``null_texts`` stand for null in columns that are not strings.
    """
    v, t, s = _col_names(i)
    absent = f"({v} IS NULL OR {t} = 'VOID')"
    target = field.dataType.simpleString()
    if isinstance(field.dataType, T.StringType):
        return f"CASE WHEN {t} = 'STRING' THEN {s} END", f"({absent} OR {t} = 'STRING')"
    if isinstance(field.dataType, (T.LongType, T.IntegerType)):
        value = (
            f"CASE WHEN {t} = 'BIGINT' THEN try_cast(try_variant_get({v}, '$', 'bigint') AS {target}) "
            f"WHEN {t} = 'STRING' AND {s} RLIKE r'{INTEGER_TEXT}' THEN try_cast({s} AS {target}) END"
        )
    elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = (
            f"CASE WHEN ({t} IN ('BIGINT', 'DOUBLE', 'FLOAT', 'STRING') OR startswith({t}, 'DECIMAL')) "
            f"AND {s} RLIKE r'{NUMERIC_TEXT}' THEN try_cast({s} AS {target}) END"
        )
    else:
        raise TypeError(f"unsupported landing column type {field.dataType}")
    if null_texts:
        listed = ", ".join(f"r'{text}'" for text in null_texts)
        absent = f"({absent} OR ({t} = 'STRING' AND {s} IN ({listed})))"
    return value, f"({absent} OR {value} IS NOT NULL)"


_DECLARED = sorted({f.name.lower() for schema in schemas.LANDING_SCHEMAS.values() for f in schema.fields})


def _parse(body: str) -> list[Step]:
    """Parse each line once.

    ``__lkeys`` are the lower-cased keys of the line's object, repeated ones
    included, or null if the line is no JSON object. ``__obj`` maps keys to
    variants, and ``__names`` are its lower-cased keys.

    The variant parser rejects some valid JSON, such as repeated keys within a value.
    Such values are of no interest under other keys than the declared ones,
    so a rejected line is parsed again with these alone. No parser takes numbers of over a thousand
    digits. They fit no declared column, and neither does the empty object put in their place.
    """
    number = r"(?<=[:,\[\s])-?[0-9]{1000,}(?=\s*[,}\]])"
    # As a match of a wildcard, a value keeps its quotes.
    value = "coalesce(get_json_object(concat('[', __text, ']'), concat(\"$[*]['\", k, \"']\")), 'null')"
    declared = f"filter(__keys, k -> lower(k) IN ({', '.join(map(repr, _DECLARED))}))"
    rest = f"concat('{{', array_join(transform({declared}, k -> concat('\"', k, '\":', {value})), ','), '}}')"
    parsed = "try_variant_get(try_parse_json({}), '$', 'map<string,variant>')"
    return [
        {"__text": f"CASE WHEN length(`{body}`) > 1000 THEN regexp_replace(`{body}`, r'{number}', '{{}}') ELSE `{body}` END"},
        # Both parsers stop at the end of the first value. As the first of two
        # elements of an array, a line with anything after its object is invalid.
        {"__alone": "json_array_length(concat('[', __text, ',0]')) = 2"},
        {"__whole": f"CASE WHEN __alone THEN {parsed.format('__text')} END"},
        {"__keys": "CASE WHEN __alone THEN coalesce(map_keys(__whole), json_object_keys(__text)) END"},
        {"__lkeys": "transform(__keys, k -> lower(k))"},
        {"__obj": f"CASE WHEN __whole IS NULL AND __keys IS NOT NULL THEN {parsed.format(rest)} ELSE __whole END"},
        {"__names": "transform(map_keys(__obj), k -> lower(k))"},
    ]


def _stage_values(schema: T.StructType, guard: str = "true") -> list[Step]:
    """Stage each declared column's value (key matched ignoring case), type and text; only where ``guard`` holds."""
    values, texts = {}, {}
    for i, field in enumerate(schema.fields):
        v, t, s = _col_names(i)
        position = f"CAST(array_position(__names, '{field.name.lower()}') - 1 AS INT)"
        values[v] = f"CASE WHEN {guard} THEN get(map_values(__obj), {position}) END"
        texts |= {t: f"schema_of_variant({v})", s: f"try_variant_get({v}, '$', 'string')"}
    return [values, texts]


def _add(df: DataFrame, steps: list[Step]) -> DataFrame:
    for step in steps:
        df = df.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return df


def _value_columns(schema: T.StructType) -> list[str]:
    return [c for i, _ in enumerate(schema.fields) for c in _col_names(i)]


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pin the columns of ``df`` so that later filters cannot recompute them.

    Catalyst pushes a filter on a computed column below the projection that
    computes it by copying the expression into the filter. For the line
    classification that copies the whole JSON parse (once per reference,
    several times per line). A one-row-per-row generator is a boundary no
    filter is pushed through, so each line is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def _is_blank(body: str) -> str:
    return f"(`{body}` IS NULL OR `{body}` RLIKE r'^\\s*$')"


def _reason(schema: T.StructType, body: str, null_texts: tuple[str, ...] = ()) -> str:
    """SQL of why a staged line is bad under ``schema``; null for blank and good lines."""
    all_ok = " AND ".join(f"coalesce({_typed(i, f, null_texts)[1]}, false)" for i, f in enumerate(schema.fields))
    return (
        f"CASE WHEN {_is_blank(body)} THEN NULL "
        "WHEN __keys IS NULL THEN 'not_json' "
        "WHEN size(array_distinct(__lkeys)) < size(__lkeys) THEN 'duplicate_key' "
        f"WHEN __obj IS NULL OR NOT `{body}` RLIKE r'{OBJECT_SPAN}' THEN 'not_json' "
        f"WHEN NOT ({all_ok}) THEN 'wrong_type' END"
    )


def _status(body: str) -> Step:
    return {STATUS: f"CASE WHEN {_is_blank(body)} THEN 'blank' WHEN {REASON} IS NOT NULL THEN 'bad' ELSE 'good' END"}


def _classification(schema: T.StructType, body: str, null_texts: tuple[str, ...] = ()) -> list[Step]:
    return [*_parse(body), *_stage_values(schema), {REASON: _reason(schema, body, null_texts)}, _status(body)]


def _values(schema: T.StructType) -> list[str]:
    """SQL of the declared columns of a classified line, null unless it is good."""
    return [
        f"CAST(CASE WHEN {STATUS} = 'good' THEN {_typed(i, f)[0]} END AS {f.dataType.simpleString()}) AS `{f.name}`"
        for i, f in enumerate(schema.fields)
    ]


def classify_lines(lines: DataFrame, schema: T.StructType, body: str = "body", null_texts: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_status`` (blank/bad/good), ``reason`` and the typed declared columns.

    All other columns of ``lines`` are kept, so callers carry their line
    identity (``file_path``, ``line_no``) through. Texts in ``null_texts`` are
    read as null in columns that are not strings.
    """
    out = _add(lines, _classification(schema, body, null_texts))
    keep = [f"`{c}`" for c in lines.columns if c not in schema.fieldNames()]
    return evaluate_once(out.selectExpr(*keep, REASON, STATUS, *_values(schema)))


def strict_select(schema: T.StructType, table: str) -> str:
    """A SQL query for the typed rows of the text table ``table``, one per non-blank line.

    It follows the rules of :func:`classify_lines` and fails at the first bad line.
    """
    query = f"SELECT value AS body, _metadata.file_path AS file_path FROM {table}"
    for step in _classification(schema, "body"):
        query = f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in step.items())} FROM ({query})"
    # The generator keeps filters from repeating the parse; see evaluate_once.
    fields = ", ".join([f"file_path AS __file, {REASON} AS __reason, {STATUS} AS __status", *_values(schema)])
    once = f"SELECT inline(array(struct(*))) FROM (SELECT {fields} FROM ({query}))"
    error = "raise_error(concat('malformed landing record: file_path=', __file, ' reason=', __reason))"
    names = ", ".join(f"`{name}`" for name in schema.fieldNames())
    return f"SELECT {names} FROM ({once}) WHERE CASE WHEN __status = 'bad' THEN {error} ELSE __status = 'good' END"


def line_status(records: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_status`` and ``reason`` to raw records of any source, in one pass.

    Each line is judged by the schema of its own ``source``; a non-blank line
    of an unknown source is bad with reason ``unknown_source``.
    """
    out = _add(records, _parse(body))
    for source, schema in schemas.LANDING_SCHEMAS.items():
        reason = {f"__reason_{source}": _reason(schema, body)}
        out = _add(out, [*_stage_values(schema, f"source = '{source}'"), reason]).drop(*_value_columns(schema))
    by_source = " ".join(f"WHEN source = '{s}' THEN __reason_{s}" for s in schemas.LANDING_SCHEMAS)
    reason = {REASON: f"CASE WHEN {_is_blank(body)} THEN NULL {by_source} ELSE 'unknown_source' END"}
    out = _add(out, [reason, _status(body)])
    return evaluate_once(out.drop("__text", "__alone", "__whole", "__obj", "__keys", "__lkeys", "__names", *[f"__reason_{s}" for s in schemas.LANDING_SCHEMAS]))


def good_rows(classified: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Typed rows of the good lines: ``keep`` columns, then the declared columns."""
    return classified.where(F.col(STATUS) == "good").select(*keep, *schema.fieldNames())


def bad_lines(classified: DataFrame, keep: tuple[str, ...] = ("source", "file_path", "line_no", "body")) -> DataFrame:
    """Quarantine rows: the line's identity and body with the reason it is bad."""
    return classified.where(F.col(STATUS) == "bad").select(*keep, REASON)


def source_lines(records: DataFrame, source: str) -> DataFrame:
    """Raw records of one landing source."""
    return records.where(F.col("source") == source)


def classify_source(records: DataFrame, source: str) -> DataFrame:
    return classify_lines(source_lines(records, source), schemas.LANDING_SCHEMAS[source])


def classify_sources(records: DataFrame, sources: Iterable[str]) -> DataFrame:
    """:func:`classify_source` for several sources in one pass. See :func:`good_rows_of` for their typed rows.

    Lines of other sources have no status.
    """
    out = _add(records, [*_parse("body"), {REASON: "CAST(NULL AS STRING)", STATUS: "CAST(NULL AS STRING)"}])
    for source in sources:
        schema, own = schemas.LANDING_SCHEMAS[source], f"source = '{source}'"
        judged = [
            {REASON: f"CASE WHEN {own} THEN {_reason(schema, 'body')} ELSE {REASON} END"},
            {STATUS: f"CASE WHEN {own} THEN {_status('body')[STATUS]} ELSE {STATUS} END"},
            {f"__{source}": f"CASE WHEN {own} AND {STATUS} = 'good' THEN struct({', '.join(_values(schema))}) END"},
        ]
        out = _add(out, [*_stage_values(schema, own), *judged]).drop(*_value_columns(schema))
    return evaluate_once(out.select(*records.columns, REASON, STATUS, *[f"__{source}" for source in sources]))


def good_rows_of(classified: DataFrame, source: str) -> DataFrame:
    """Typed rows of the good lines of one source, from :func:`classify_sources`."""
    return classified.where((F.col("source") == source) & (F.col(STATUS) == "good")).select(f"__{source}.*")


def classify_all(records: DataFrame) -> DataFrame:
    """Status and reason of every raw line under its own source's schema."""
    return line_status(records)
