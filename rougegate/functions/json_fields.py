"""Typed access to fields of JSON message values, without inference.

Messages are parsed once into a VARIANT with ``try_parse_json``.  Each field
is then inspected by its JSON type (``schema_of_variant``) before it is cast:
``from_json`` would turn the number ``5`` into the string ``"5"`` and a
variant cast would turn ``"1"`` or ``1.5`` into the integer 1, both of which
the validation rules must refuse.

:func:`parse_record` extracts every field a consumer needs and its JSON type
into columns of their own (``_f_<name>`` and ``_t_<name>``) in projections
that run once per record.  The accessors of :class:`JsonRecord` return Spark
SQL expression text over those columns; a consumer combines them into a
few ``expr`` calls, so building a decoder costs a handful of round trips to
the JVM rather than one per expression node.  A field's type is NULL when the
key is absent and ``'VOID'`` for a JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

INT_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
NUM_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'DOUBLE', 'FLOAT')"


class JsonRecord:
    """SQL expression text for the fields :func:`parse_record` extracted."""

    @staticmethod
    def field(name: str) -> str:
        return f"`_f_{name}`"

    @staticmethod
    def jtype(name: str) -> str:
        """JSON type name of a field; NULL if absent, 'VOID' if JSON null."""
        return f"`_t_{name}`"

    def get(self, name: str, spark_type: str) -> str:
        return f"try_variant_get({self.field(name)}, '$', '{spark_type}')"

    # -- type tests -------------------------------------------------------
    def missing(self, name: str) -> str:
        """Absent or JSON null."""
        return f"coalesce({self.jtype(name)} = 'VOID', true)"

    def is_string(self, name: str) -> str:
        return f"coalesce({self.jtype(name)} = 'STRING', false)"

    def is_integer(self, name: str) -> str:
        return f"coalesce({self.jtype(name)} IN {INT_TYPES}, false)"

    def is_number(self, name: str) -> str:
        t = self.jtype(name)
        return f"coalesce({t} IN {NUM_TYPES} OR startswith({t}, 'DECIMAL'), false)"

    def is_whole_number(self, name: str) -> str:
        """A JSON number without a fractional part (``2`` or ``2.0``)."""
        t, dbl = self.jtype(name), self.get(name, "double")
        return (f"coalesce({t} IN {INT_TYPES} "
                f"OR (startswith({t}, 'DECIMAL') AND endswith({t}, ',0)')) "
                f"OR ({t} IN ('DOUBLE', 'FLOAT') AND {dbl} = floor({dbl})), false)")

    # -- values -----------------------------------------------------------
    def string(self, name: str) -> str:
        """The field if it is a JSON string, else NULL."""
        return f"CASE WHEN {self.is_string(name)} THEN {self.get(name, 'string')} END"

    def id_text(self, name: str) -> str:
        """A string as is, a number as its decimal text, else NULL."""
        whole = self.get(name, "decimal(38,0)")
        return (f"CASE WHEN {self.jtype(name)} IN ('DOUBLE', 'FLOAT') "
                f"AND {self.get(name, 'double')} = CAST({whole} AS DOUBLE) "
                f"THEN CAST({whole} AS STRING) "
                f"WHEN {self.is_string(name)} OR {self.is_number(name)} "
                f"THEN {self.get(name, 'string')} END")

    def truthy_id(self, name: str) -> str:
        """True for a non-empty string or a non-zero number (JavaScript truthiness
        restricted to the two types an id may have)."""
        return (f"coalesce(({self.is_string(name)} AND {self.get(name, 'string')} != '') "
                f"OR ({self.is_number(name)} AND {self.get(name, 'double')} != 0), false)")

    def integer(self, name: str) -> str:
        """The field as INT if it is a JSON integer that fits, else NULL."""
        return f"CASE WHEN {self.is_integer(name)} THEN {self.get(name, 'int')} END"

    def whole_integer(self, name: str) -> str:
        return f"CASE WHEN {self.is_whole_number(name)} THEN {self.get(name, 'int')} END"

    def bigint(self, name: str) -> str:
        return f"CASE WHEN {self.is_integer(name)} THEN {self.get(name, 'bigint')} END"

    def double(self, name: str) -> str:
        """The field as DOUBLE if it is a JSON number, else NULL."""
        return f"CASE WHEN {self.is_number(name)} THEN {self.get(name, 'double')} END"


#: The parser ignores what follows the first JSON value of a text.  So a value
#: is parsed as the first element of an array that ends in a hash of the value:
#: only a single JSON value is followed directly by it, and by nothing else.
PARSE_SQL = """try_parse_json(concat('[', value, ',"h', xxhash64(value), '"]'))"""

DECODE_ERROR_SQL = """CASE
  WHEN value IS NULL THEN 'null value'
  WHEN value = '' THEN 'empty value'
  WHEN _a IS NULL THEN 'malformed JSON or repeated key'
  WHEN coalesce(try_variant_get(_a, '$[1]', 'string') <> concat('h', xxhash64(value)), true)
    OR variant_get(_a, '$[2]', 'variant') IS NOT NULL THEN 'text after the JSON object'
  WHEN NOT startswith(schema_of_variant(_v), 'OBJECT') THEN 'not a JSON object'
END"""


def parse_record(df: DataFrame, fields: list[str], error: str = "_decode_error") -> DataFrame:
    """Parse the ``value`` column once and add each field with its JSON type,
    plus the decode error, if any.

    A value fails to decode when it is NULL or '', is not valid JSON (including
    text after the closing brace), has a repeated key, or is not an object.
    """
    df = df.selectExpr("*", f"{PARSE_SQL} AS _a")
    df = df.selectExpr("*", "variant_get(_a, '$[0]', 'variant') AS _v")
    df = df.selectExpr("*", f"{DECODE_ERROR_SQL} AS `{error}`",
                       *[f"variant_get(_v, '$.{n}', 'variant') AS `_f_{n}`" for n in fields])
    return df.selectExpr("*", *[f"schema_of_variant(`_f_{n}`) AS `_t_{n}`" for n in fields]) \
             .drop("_a", "_v")


def drop_parsed(df: DataFrame, fields: list[str], error: str = "_decode_error") -> list[str]:
    """The columns of ``df`` other than those :func:`parse_record` added."""
    added = {error, *[f"_f_{n}" for n in fields], *[f"_t_{n}" for n in fields]}
    return [c for c in df.columns if c not in added]
