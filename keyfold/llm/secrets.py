"""Credentials in text, told apart from widely copied examples by who holds them.

Patterns propose candidates. Each candidate's hash is counted over the whole corpus by distinct
documents and distinct owners: a value many owners share is a published example, one that few owners
hold looks live. What is assigned to a name such as "secret" must also look like a credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.text import count_kind, match_spans, overlaps_any, span_list
from keyfold.sources.tables import read_table
from keyfold.sources.workspace import fresh_folder

#: A setting that names a secret, with its value; the value needs 6 characters.
ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]++"
#: A maximal run of hexadecimal digits, 24 or more.
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: A private key from its first line to its END line or, where that is missing, to the end of the
#: encoded body. Line breaks may be written out as \\n, and lines may be quoted.
KEY_BLOCK = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:\s*+[A-Z][A-Za-z-]*+:[^\r\n]*+)*+(?:(?:\s|\\[nr]|[>|\"'#*])*+[A-Za-z0-9+/=]{16,}+)++"
    r"(?:(?:\s|\\r)*?(?:\n|\\n)[\x20\t>|]*+[A-Za-z0-9+/=]{1,15}+(?=[\"']?\s*?(?:\n|\\n|$)))?)"
)
#: What surrounds and breaks up a key's body.
KEY_FRAME = r"-----[A-Z0-9 ]+-----|\\[nr]|[^A-Za-z0-9+/=]"
#: Forms with a published prefix or frame: private key blocks, signed web tokens, vendor keys.
FRAMED = (
    KEY_BLOCK + r"|(?<![A-Za-z0-9_])(?:eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"
    r"|gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{30,})"
)
#: Kinds in the order that settles equal starts.
KINDS = ("assign", "access", "hex", "framed")
#: A value held by at most this many owners looks live: people paste a key twice, examples spread further.
LIVE_OWNERS = 2
#: An assigned value looks like a credential if it is this long and mixes letters with digits.
CREDENTIAL = r"^(?=.*[0-9])(?=.*[A-Za-z]).{8,}"


def is_key_block(value: Column) -> Column:
    return value.startswith("-----BEGIN ")


def candidate_spans(text: Column) -> Column:
    """All candidates of a text by start, then kind. ``framed`` ones overlapping others are left out.

    Private keys always stay: another match inside one covers only a part of it.
    """
    value_length = lambda v: F.char_length(F.regexp_extract(v, ASSIGNMENT, 1))
    base = F.concat(
        match_spans(text, ASSIGNMENT, "assign", keep=lambda v: value_length(v) >= 6),
        match_spans(text, ACCESS_KEY, "access", keep=lambda v: F.char_length(v) >= 20, hint=text.contains("AKIA")),
        match_spans(text, HEX_KEY, "hex"),
    )
    framed = match_spans(text, FRAMED, "framed")
    return F.concat(base, F.filter(framed, lambda s: is_key_block(s["value"]) | ~overlaps_any(s, base)))


def in_text_order(spans: Column) -> Column:
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"]).cast("int")
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda s: s["span"])


def secret_value(span: Column) -> Column:
    """The credential itself, without the name it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNMENT, 1)).otherwise(span["value"])


def looks_secret(span: Column) -> Column:
    """False for plain words and numbers that only follow a name such as "secret"."""
    return (span["kind"] != "assign") | secret_value(span).rlike(CREDENTIAL)


def identity(span: Column) -> Column:
    """What makes two secrets the same: of a private key its body, however its lines are broken."""
    value = secret_value(span)
    whole_key = (span["kind"] == "framed") & is_key_block(value)
    return F.when(whole_key, F.regexp_replace(value, KEY_FRAME, "")).otherwise(value)


def find_secrets(docs: DataFrame, text_column: str = "text", owner_column: str = "source") -> DataFrame:
    """Every row of ``docs`` as ``record`` with its ``secrets`` in text order.

    A secret is ``kind, start, end, value, documents, owners, live``: how many rows and distinct
    owners hold the value in the whole table, and whether it looks live. A row that holds a value twice
    counts once. A null owner counts as one
    owner of its own. Null and empty texts have no secrets; repeated rows are separate documents.
    The scan's findings are written once to the shared folder, so the text is matched only once.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "secrets")
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").alias("record"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        in_text_order(candidate_spans(F.col(text_column))).alias("spans"),
    ).write.parquet(folder)
    found = spark.read.parquet(folder)

    each = found.select("row", "owner", F.posexplode("spans").alias("nth", "span")).withColumn(
        "digest", F.sha2(identity(F.col("span")), 256)
    )
    # Rows per owner first: a value that a third of all documents copy shrinks before it moves.
    held = (
        each.select("digest", "owner", "row")
        .distinct()
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("documents"))
        .groupBy("digest")
        .agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"))
    )
    judged = (
        each.join(held, "digest")
        .select(
            "row",
            F.struct(
                "nth",
                "span.*",
                "documents",
                "owners",
                ((F.col("owners") <= LIVE_OWNERS) & looks_secret(F.col("span"))).alias("live"),
            ).alias("secret"),
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("secret")).alias("secrets"))
    )
    none = F.array().cast(judged.schema["secrets"].dataType)
    plain = found.where(F.size("spans") == 0).select("record", none.alias("secrets"))
    return plain.unionByName(
        found.where(F.size("spans") > 0).join(judged, "row").select("record", "secrets")
    )


def may_hold_secrets(text: Column) -> Column:
    """True for every text with a candidate, and for a few others."""
    found = text.rlike(ASSIGNMENT) | text.contains("AKIA") | text.rlike(HEX_KEY) | text.rlike(FRAMED)
    return F.coalesce(found, F.lit(False))


def masked(text: Column, secrets: Column) -> Column:
    """``text`` with the place of every live secret's value replaced by ``[secret]``."""
    # The value stands at the end of an assignment; all other matches are the value.
    place = lambda s: F.struct((s["end"] - F.char_length(secret_value(s))).alias("start"), s["end"].alias("end"))
    places = F.sort_array(F.transform(F.filter(secrets, lambda s: s["live"]), place))

    def step(state: Column, p: Column) -> Column:
        upto = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, p["start"] - state["at"])))
        return F.struct(
            F.greatest(state["at"], p["end"]).alias("at"),
            # A value that begins inside the one before it is part of that one.
            F.when(p["start"] >= state["at"], upto).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, F.char_length(text))))
    return F.when(F.size(places) > 0, F.array_join(F.aggregate(places, start, step, rest), "[secret]")).otherwise(text)


def redact_secrets(docs: DataFrame, text_column: str = "text", owner_column: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``[secret]``; no row is dropped.

    Only the matched places change: the same word elsewhere in the text stays.
    """
    maybe = may_hold_secrets(F.col(text_column))
    found = find_secrets(docs.where(maybe), text_column, owner_column)
    record = F.col("record")
    text = masked(record[text_column], F.col("secrets"))
    clean = found.select(*[(text if c == text_column else record[c]).alias(c) for c in docs.columns])
    return docs.where(~maybe).unionByName(clean)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per row of ``documents``: counts, a digest of the base spans, and all spans.

    All base spans stay whoever holds them; ``framed`` ones are listed only if they look live.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    found = find_secrets(docs).select(F.col("record.doc_id").alias("doc_id"), "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "framed")
    listed = F.filter("secrets", lambda s: (s["kind"] != "framed") | s["live"])
    return found.select(
        "doc_id",
        *[count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(listed).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
