"""Landed detail responses: decoding, validity, the raw envelope and cleaning.

All operators here are narrow (one pass over the responses, no shuffle except
for the outcome counts and the search for changed records), so they scale with the number of responses and keep the
work in native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions import payload_fields as pf
from ludica.functions.compare import comparable
from ludica.schemas import COUNTER_COLUMNS, STAGING_COLUMNS, TRACKED_COLUMNS
from ludica.session import apply_required_conf

_FIELDS = [
    "appid", "name", "developer", "publisher", "score_rank", "owners", "genre",
    "languages", "tags", "price", "initialprice", "discount", *COUNTER_COLUMNS,
]


def _prepare(payloads: DataFrame) -> DataFrame:
    apply_required_conf(payloads.sparkSession)
    return payloads


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Kind of JSON each response holds, its distinct key count and own appid.

    Never fails on bad text: anything that is not one valid JSON value gives a
    NULL kind.
    """
    p = _prepare(payloads).select("fetch_id", "payload", pf.parse_enclosed(F.col("payload")).alias("_e"))
    p = p.select("fetch_id", "payload", pf.only_value(F.col("_e"), F.col("payload")).alias("v"))
    p = p.select("fetch_id", pf.json_kind(F.col("payload"), F.col("v")).alias("json_kind"), "v")
    return p.select(
        "fetch_id", "json_kind",
        F.when(F.col("json_kind") == "object", pf.key_count(F.col("v"))).alias("key_count"),
        F.when(F.col("json_kind") == "object", pf.object_appid(F.col("v"))).alias("payload_appid"),
    )


def with_parsed(payloads: DataFrame) -> DataFrame:
    """Add ``kind`` and ``v``, the parsed response, for status-200 rows (each body parsed once)."""
    p = _prepare(payloads)
    cols = [c for c in p.columns]
    parsed = p.select(*cols, F.when(F.col("http_status") == 200, pf.parse_enclosed(F.col("payload"))).alias("_e"))
    valued = parsed.select(*cols, pf.only_value(F.col("_e"), F.col("payload")).alias("v"))
    return valued.select(*cols, pf.json_kind(F.col("payload"), F.col("v")).alias("kind"), "v")


def usable(v: Column, kind: Column) -> Column:
    return pf.is_usable_object(v, kind)


def valid_payloads(payloads: DataFrame, keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Responses that count as a usable detail record, with the parsed value ``v``.

    Usable means: status 200, one valid JSON object with at least one key, and
    an own appid that is not the not-found marker. A missing or different own
    appid passes; the requested id is the one kept.
    """
    cols = ["fetch_id", "appid", "load_date", "run_id", *keep_columns]
    # The one-element explode fences the parsed value: Catalyst cannot push the
    # validity filter below a generator, so each body is parsed once, not once
    # for the filter and again for every projection above it.
    parsed = with_parsed(payloads).select(
        *cols, F.explode(F.array(F.struct("kind", "v"))).alias("p")).select(*cols, "p.kind", "p.v")
    return parsed.filter(usable(F.col("v"), F.col("kind"))).drop("kind")


def _fields(valid: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, pf.Field]]:
    """Read every known field of ``v`` once, plus the owner pieces and decimal readings.

    Returns the frame and the :class:`Field` handles that the cleaning rules use.
    """
    keys = list(_FIELDS) + [k for k in extra if k not in _FIELDS]
    df, fields = pf.read_fields(valid, "v", keys)
    cols = df.columns
    split = df.select(*cols, F.split(F.regexp_replace(fields["owners"].text, ",", ""), r" \.\. ", -1)
                      .alias("own_pieces"))
    low, high = pf.owner_pieces_from(F.col("own_pieces"))
    read = split.select(*cols, low.alias("own_low"), high.alias("own_high"),
                        *[pf.decimal_text(fields[k]).alias(f"dec_{k}") for k in _DECIMAL_FIELDS])
    return read, fields


_DECIMAL_FIELDS = ("price", "initialprice", "discount")


def _dec(name: str) -> Column:
    return F.col(f"dec_{name}")


def raw_envelope(payloads: DataFrame) -> DataFrame:
    """The raw zone record: requested id, the response's name if it is text, the untouched text, run date."""
    valid = valid_payloads(payloads, keep_columns=("payload",))
    return valid.select(
        "fetch_id", "appid",
        pf.inline_field(pf.field(F.col("v"), "name")).text.alias("name"),
        F.col("payload").alias("data"),
        "load_date",
    )


def label_columns(fields: dict[str, pf.Field]) -> dict[str, Column]:
    return {
        "developer": pf.label(fields["developer"]),
        "publisher": pf.label(fields["publisher"]),
        "score_rank": pf.score_rank(fields["score_rank"]),
    }


def counter_columns(fields: dict[str, pf.Field]) -> dict[str, Column]:
    return {c: pf.counter(fields[c]) for c in COUNTER_COLUMNS}


def owner_columns(fields: dict[str, pf.Field]) -> dict[str, Column]:
    owners, low, high = pf.owner_bounds(fields["owners"], F.col("own_low"), F.col("own_high"))
    return {"owners": owners, "min_owners": low, "max_owners": high}


def clean_columns(fields: dict[str, pf.Field]) -> dict[str, Column]:
    """The cleaned value of each of the 21 attributes, by name."""
    cols: dict[str, Column] = {
        "appid": F.col("appid"),
        "name": fields["name"].text,
        "genre": pf.split_list(fields["genre"], drop_empty=False),
        "tags": pf.tag_names(fields["tags"]),
        "languages": pf.split_list(fields["languages"], drop_empty=True),
        "price": pf.cents_to_dollars(fields["price"], _dec("price")),
        "initialprice": pf.cents_to_dollars(fields["initialprice"], _dec("initialprice")),
        "discount": pf.discount(fields["discount"], _dec("discount")),
    }
    cols.update(label_columns(fields))
    cols.update(counter_columns(fields))
    cols.update(owner_columns(fields))
    return cols


def _named(cols: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in cols.items()]


def _staging_projection(cols: dict[str, Column]) -> list[Column]:
    return [cols[c].alias(c) if c in cols else F.col(c) for c in STAGING_COLUMNS]


def project_clean(valid: DataFrame, leading: tuple[str, ...] = ("fetch_id",),
                  extra_fields: dict[str, str] | None = None) -> DataFrame:
    """The typed catalog record for each usable response in ``valid`` (from valid_payloads).

    ``extra_fields`` maps further payload keys to a type; they are read as
    integers/strings when they have that type and appended as columns, which is
    how a new source field reaches staging.
    """
    extra_fields = extra_fields or {}
    df, fields = _fields(valid, tuple(extra_fields))
    ordered = _staging_projection(clean_columns(fields))
    extras = []
    for key, dtype in extra_fields.items():
        f = fields[key]
        if dtype in ("bigint", "long", "int"):
            extras.append(F.when(f.is_integer, F.try_variant_get(f.value, "$", "bigint")).alias(key))
        else:
            extras.append(f.text.cast(dtype).alias(key))
    return df.select(*leading, *ordered, *extras)


class UnreadableFieldError(ValueError):
    """Raised by strict cleaning when a field value cannot be read."""


def clean_catalog(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """The 22-column cleaned record (plus fetch_id) for every usable response.

    Repeated responses stay. By default no field value makes the job fail; a
    value that cannot be read becomes NULL. With ``strict``, an unreadable
    owners, price, initialprice or discount value raises, as the source job
    did (use :func:`quarantine_rows` to set such values aside instead).
    """
    valid = valid_payloads(payloads)
    if strict:
        bad = quarantine_rows(valid).limit(1).collect()
        if bad:
            row = bad[0]
            raise UnreadableFieldError(f"response {row['fetch_id']}: {row['field']} = {row['value']}")
    return project_clean(valid)


def changed_records(payloads: DataFrame) -> DataFrame:
    """The cleaned records that bring news: an app's first, and each that differs from the one right before it.

    Records follow one another by load date, then by the time and id of their
    request. They differ by the null-safe rule (tags as sets). An app's window
    holds its usable responses and spills to disk where they are many.
    """
    records = project_clean(valid_payloads(payloads, keep_columns=("fetched_at",)), ("fetch_id", "fetched_at"))
    in_order = Window.partitionBy("appid").orderBy("load_date", "fetched_at", "fetch_id")
    state = F.struct(*[comparable(F.col, c).alias(c) for c in TRACKED_COLUMNS])
    # A first record has no state before it, and NULL equals no state.
    news = records.withColumn("state", state).withColumn("before", F.lag("state").over(in_order))
    return news.where(~F.col("state").eqNullSafe(F.col("before"))).drop("fetched_at", "state", "before")


def _select_fields(payloads: DataFrame, build) -> DataFrame:
    df, fields = _fields(valid_payloads(payloads))
    return df.select("fetch_id", *_named(build(fields)))


def fill_labels(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, label_columns)


def default_counters(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, counter_columns)


def normalize_tags(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, lambda f: {"tags": pf.tag_names(f["tags"])})


def parse_owner_range(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, owner_columns)


def split_genres(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, lambda f: {"genre": pf.split_list(f["genre"], drop_empty=False)})


def split_languages(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, lambda f: {"languages": pf.split_list(f["languages"], drop_empty=True)})


def cents_to_dollars(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, lambda f: {
        "price": pf.cents_to_dollars(f["price"], _dec("price")),
        "initialprice": pf.cents_to_dollars(f["initialprice"], _dec("initialprice")),
    })


def parse_discount(payloads: DataFrame) -> DataFrame:
    return _select_fields(payloads, lambda f: {"discount": pf.discount(f["discount"], _dec("discount"))})


def _failure_checks(fields: dict[str, pf.Field]) -> list[tuple[str, Column]]:
    return [
        ("owners", pf.owners_unreadable(fields["owners"], F.col("own_low"), F.col("own_high"))),
        ("price", pf.price_unreadable(fields["price"], _dec("price"))),
        ("initialprice", pf.price_unreadable(fields["initialprice"], _dec("initialprice"))),
        ("discount", pf.discount_unreadable(fields["discount"], _dec("discount"))),
    ]


def quarantine_rows(valid: DataFrame) -> DataFrame:
    """One row per usable response and field the source job would have failed on.

    ``value`` is the field's value as JSON text.
    """
    df, fields = _fields(valid)
    failures = F.array(*[
        F.when(F.coalesce(bad, F.lit(False)),
               F.struct(F.lit(name).alias("field"), F.to_json(fields[name].value).alias("value")))
        for name, bad in _failure_checks(fields)
    ])
    exploded = df.select("fetch_id", "appid", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
    return exploded.select("fetch_id", "appid", "f.field", "f.value")


def split_strict(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined field values, cleaned records of responses with no failing field)."""
    df, fields = _fields(valid)
    bad = F.lit(False)
    for _, check in _failure_checks(fields):
        bad = bad | F.coalesce(check, F.lit(False))
    cleaned = df.filter(~bad).select("fetch_id", *_staging_projection(clean_columns(fields)))
    return quarantine_rows(valid), cleaned


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Requests and distinct apps per load date and outcome.

    Outcomes: valid, not_found (status 200, appid 999999), bad_body (other
    status-200 rows), http_<status>, timeout (no status).
    """
    parsed = with_parsed(payloads).select("load_date", "appid", "http_status", "kind", "v")
    is_object = F.coalesce(F.col("kind") == "object", F.lit(False))
    outcome = (F.when(F.col("http_status").isNull(), F.lit("timeout"))
               .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
               .when(usable(F.col("v"), F.col("kind")), F.lit("valid"))
               .when(is_object & pf.is_not_found(F.col("v")), F.lit("not_found"))
               .otherwise(F.lit("bad_body")))
    return (parsed.select("load_date", "appid", outcome.alias("outcome"))
            .groupBy("load_date", "outcome")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("appid").alias("apps")))
