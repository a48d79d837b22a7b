"""Column expressions that read fields of a landed JSON detail response.

A response is parsed once into a VARIANT. Each field is then read with the
source job's defaults, which tell apart three cases a struct schema would merge:
the key is absent, its value is JSON null, or it holds a value. Everything is a
native expression, so cleaning stays inside the JVM.

A field is read once into three columns (:class:`Field`): its VARIANT value,
the value's type name and, for JSON strings, its text. The cleaning rules
then only compare these columns; each costly step (type inspection, string
extraction, owner-range splitting) runs once per field and row in its own
projection instead of being repeated inside conditional branches, where
common-subexpression elimination does not reach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.strip() and str.isspace() see it.
SPACE_CLASS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
# White space JSON allows around a value.
JSON_SPACE = r"[ \t\n\r]"
# The not-found answer carries this appid.
NOT_FOUND_APPID = 999999

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def parse_enclosed(text: Column) -> Column:
    """The text as the first item of a JSON array that ends with the text's own digest, or NULL.

    The parser accepts text after a value, so a body is parsed inside an array:
    only a body of exactly one value leaves the digest in second place, and no
    body can hold its own digest.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]')))


def only_value(enclosed: Column, text: Column) -> Column:
    """The value of a text from :func:`parse_enclosed`, or NULL when the text is not exactly one value."""
    alone = ((F.try_variant_get(enclosed, "$[1]", "string") == F.sha2(text, 256))
             & F.try_variant_get(enclosed, "$[2]", "variant").isNull())
    return F.when(alone, F.try_variant_get(enclosed, "$[0]", "variant"))


def json_kind(text: Column, parsed: Column) -> Column:
    """JSON type of a whole text: object, array, string, number, boolean or null.

    ``parsed`` is the text's only value. NULL when there is none: the text is
    NULL, empty or not one valid JSON value.
    """
    first = F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1)
    kind = (F.when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(first == '"', F.lit("string"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .when(first == "n", F.lit("null"))
            .otherwise(F.lit("number")))
    return F.when(parsed.isNotNull(), kind)


def field(v: Column, key: str) -> Column:
    """A top-level field as a VARIANT: SQL NULL when absent, variant null for JSON null."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def value_type(fv: Column) -> Column:
    """Type name of a value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<...>..."""
    return F.schema_of_variant(fv)


@dataclass(frozen=True)
class Field:
    """A response field read once: value (VARIANT, SQL NULL when absent), type name, string text."""

    value: Column
    vtype: Column
    text: Column

    @property
    def absent(self) -> Column:
        return self.value.isNull()

    @property
    def json_null(self) -> Column:
        return self.vtype == "VOID"

    @property
    def missing(self) -> Column:
        """Absent or JSON null."""
        return self.value.isNull() | (self.vtype == "VOID")

    @property
    def is_string(self) -> Column:
        return self.vtype == "STRING"

    @property
    def is_number(self) -> Column:
        return self.vtype.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$")

    @property
    def is_integer(self) -> Column:
        return self.vtype.isin(*_INTEGER_TYPES)


def inline_field(fv: Column) -> Field:
    """A Field computed in place from a VARIANT value (for one-off use)."""
    t = value_type(fv)
    return Field(fv, t, F.when(t == "STRING", F.try_variant_get(fv, "$", "string")))


def read_fields(df: DataFrame, v: str, keys: list[str], prefix: str = "f") -> tuple[DataFrame, dict[str, Field]]:
    """Add, per key, the value, type and text columns of a top-level field of ``v``.

    Three projections: values, then types, then texts, so each is computed
    once per row and later rules reference columns.
    """
    base = [c for c in df.columns if c != v]
    vals = df.select(*base, *[field(F.col(v), k).alias(f"{prefix}_{k}") for k in keys])
    cols = vals.columns
    typed = vals.select(*cols, *[value_type(F.col(f"{prefix}_{k}")).alias(f"{prefix}t_{k}") for k in keys])
    cols = typed.columns
    texts = typed.select(*cols, *[
        F.when(F.col(f"{prefix}t_{k}") == "STRING", F.try_variant_get(F.col(f"{prefix}_{k}"), "$", "string"))
        .alias(f"{prefix}s_{k}") for k in keys])
    return texts, {k: Field(F.col(f"{prefix}_{k}"), F.col(f"{prefix}t_{k}"), F.col(f"{prefix}s_{k}")) for k in keys}


def string_value(f: Field) -> Column:
    """The value when it is a JSON string, else NULL."""
    return f.text


def scalar_text(f: Field) -> Column:
    """A value as text: strings verbatim, numbers and booleans as written; objects and arrays as JSON."""
    nested = f.vtype.startswith("OBJECT") | f.vtype.startswith("ARRAY")
    return (F.when(f.is_string, f.text)
            .when(f.missing, F.lit(None).cast("string"))
            .when(nested, F.to_json(f.value))
            .otherwise(F.try_variant_get(f.value, "$", "string")))


def key_count(v: Column) -> Column:
    """Number of distinct top-level keys of an object, else NULL."""
    return F.size(F.try_variant_get(v, "$", "map<string,variant>")).cast("int")


def object_appid(v: Column) -> Column:
    """The object's own appid when it is an integer, else NULL."""
    f = inline_field(field(v, "appid"))
    return F.when(f.is_integer, F.try_variant_get(f.value, "$", "bigint"))


def is_not_found(v: Column) -> Column:
    """True when the object's own appid is the number 999999 (the not-found answer)."""
    f = inline_field(field(v, "appid"))
    return F.coalesce(f.is_number & (F.try_variant_get(f.value, "$", "double") == float(NOT_FOUND_APPID)),
                      F.lit(False))


def is_usable_object(v: Column, kind: Column) -> Column:
    """An object with at least one key whose own appid is not the not-found marker."""
    return F.coalesce((kind == "object") & (key_count(v) > 0) & ~is_not_found(v), F.lit(False))


def label(f: Field) -> Column:
    """Developer or publisher: 'Unknown' when absent, null or empty, else the value as text."""
    return F.when(f.missing | (f.is_string & (f.text == "")), F.lit("Unknown")).otherwise(scalar_text(f))


def score_rank(f: Field) -> Column:
    """'N/A' when absent, null, empty or the number 0; otherwise the value as text ('0' text stays)."""
    zero = F.coalesce(f.is_number & (F.try_variant_get(f.value, "$", "double") == 0.0), F.lit(False))
    empty = f.is_string & (f.text == "")
    return F.when(f.missing | empty | zero, F.lit("N/A")).otherwise(scalar_text(f))


def counter(f: Field) -> Column:
    """0 when the key is absent, NULL for JSON null, else the integer value (NULL if unreadable)."""
    return (F.when(f.absent, F.lit(0).cast("bigint"))
            .when(f.json_null, F.lit(None).cast("bigint"))
            .otherwise(F.try_variant_get(f.value, "$", "bigint")))


def tag_names(f: Field) -> Column:
    """Keys of a tag -> votes object, lower-cased and distinct; [] for anything else."""
    keys = F.map_keys(F.try_variant_get(f.value, "$", "map<string,variant>"))
    normalized = F.array_sort(F.array_distinct(F.transform(keys, lambda k: F.lower(k))))
    return F.coalesce(normalized, F.array().cast("array<string>"))


# An integer (as Python's int() reads it) or a decimal number (as float() reads it,
# without inf or nan), white space around it allowed; group 1 is the number.
_SPACED_INTEGER = f"^{SPACE_CLASS}*([+-]?[0-9]+){SPACE_CLASS}*$"
_SPACED_DECIMAL = f"^{SPACE_CLASS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?){SPACE_CLASS}*$"


def _integer_piece(piece: Column) -> Column:
    number = F.regexp_extract(piece, _SPACED_INTEGER, 1)
    return F.when(number != "", number.try_cast("bigint"))


def owner_pieces(f: Field) -> tuple[Column, Column]:
    """(low, high) integers of the owner estimate text, NULL when a used piece is not an integer.

    Commas are removed and the text is split on the literal ' .. '; one piece
    gives low = high and pieces after the second are ignored.
    """
    return owner_pieces_from(F.split(F.regexp_replace(f.text, ",", ""), r" \.\. ", -1))


def owner_pieces_from(pieces: Column) -> tuple[Column, Column]:
    """(low, high) from the owner text already split into pieces."""
    low = _integer_piece(F.get(pieces, 0))
    high = _integer_piece(F.coalesce(F.get(pieces, 1), F.get(pieces, 0)))
    return low, high


def owner_bounds(f: Field, low: Column, high: Column) -> tuple[Column, Column, Column]:
    """(owners, min_owners, max_owners): 0 and 0 when absent; NULL bounds unless both pieces read."""
    readable = low.isNotNull() & high.isNotNull()
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("bigint")
    min_owners = F.when(f.absent, zero).when(readable, low).otherwise(none)
    max_owners = F.when(f.absent, zero).when(readable, high).otherwise(none)
    return f.text, min_owners, max_owners


def owners_unreadable(f: Field, low: Column, high: Column) -> Column:
    """True when the owners key is present but its bounds cannot be read."""
    return ~f.absent & (low.isNull() | high.isNull())


def split_list(f: Field, drop_empty: bool) -> Column:
    """Split comma-separated text and strip each piece; [] for absent, null or empty text.

    Empty pieces are kept (genres) or dropped (languages). A non-text value
    cannot be read and gives NULL.
    """
    pieces = F.transform(F.split(f.text, ",", -1), strip_space)
    if drop_empty:
        pieces = F.filter(pieces, lambda p: p != "")
    empty = F.array().cast("array<string>")
    return (F.when(f.missing, empty)
            .when(f.is_string & (f.text == ""), empty)
            .when(f.is_string, pieces)
            .otherwise(F.lit(None).cast("array<string>")))


def decimal_text(f: Field) -> Column:
    """Text that reads as a decimal number, as a double; NULL otherwise."""
    number = F.regexp_extract(f.text, _SPACED_DECIMAL, 1)
    return F.when(number != "", number.try_cast("double"))


def number_value(f: Field, decimal: Column) -> Column:
    """A JSON number, or text that reads as a decimal number (``decimal``), as a double."""
    return F.when(f.is_number, F.try_variant_get(f.value, "$", "double")).when(f.is_string, decimal)


def cents_to_dollars(f: Field, decimal: Column) -> Column:
    """Price in dollars: 0.0 for absent, null or 'Free to Play'; the number / 100; else NULL."""
    free = f.is_string & (f.text == "Free to Play")
    return F.when(f.missing | free, F.lit(0.0)).otherwise(number_value(f, decimal) / F.lit(100.0))


def price_unreadable(f: Field, decimal: Column) -> Column:
    """True when a price is text that is neither 'Free to Play' nor a decimal number."""
    return f.is_string & (f.text != "Free to Play") & decimal.isNull()


def discount(f: Field, decimal: Column) -> Column:
    """Discount percentage: 0.0 for absent, null or empty; the number, unscaled; else NULL."""
    empty = f.is_string & (f.text == "")
    return F.when(f.missing | empty, F.lit(0.0)).otherwise(number_value(f, decimal))


def discount_unreadable(f: Field, decimal: Column) -> Column:
    """True when a discount is non-empty text that is not a decimal number."""
    return f.is_string & (f.text != "") & decimal.isNull()
