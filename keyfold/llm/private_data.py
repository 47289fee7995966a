"""Personal data in text: format rules plus boosted trees over loose candidates.

Strict formats find e-mail addresses, IP addresses, card and phone numbers. High-recall generators
then propose looser spans that may overlap, gradient-boosted trees score them from their format and the
characters around them, and the best of those that overlap is taken. The trees are fitted on strict
matches of all texts and on invented ones, rewritten without the marks that give them away, against
harmless numbers and phrases in the same places. Candidates with equal features are fitted as one row with
a weight, so what the trees read hardly grows with the texts. They become one Spark expression, so texts are
scored in place.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.text import count_kind, match_spans, overlaps_any, span_list
from keyfold.sources.tables import read_table

# A run that could start a match earlier is entered only at its start or where the last match ended.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Every part of an address is at most 255; leading zeros do not count.
IP_VALUE = r"^(?:(?:^|\.)0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?=\.|$)){4}$"
KINDS = ("email", "ip", "card", "phone")

#: Loose forms: numbers written in groups, and addresses that spell out the at sign or lack a domain.
LOOSE = (
    r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
    r"|(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]++"
)
#: Numbers without spaces, and phone numbers of three groups, which a longer run of numbers may hide.
UNSPACED = r"[+(]?[0-9](?:[()./-]{0,2}[0-9]){6,}+"
THREE_GROUPS = (
    r"(?<![0-9])(?<![0-9][./-])\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![./-]?[0-9])"
)
#: Words before a span that announce personal data.
CUES = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|card|visa|account|iban|ssn|passport|address|ip)\W*$"

#: Calendar dates, year first or last.
DATE = (
    r"(?<![0-9])(?:(?:19|20)[0-9]{2}[-/.](?:0?[1-9]|1[0-2])[-/.](?:[12][0-9]|3[01]|0?[1-9])"
    r"|(?:[12][0-9]|3[01]|0?[1-9])[-/.](?:[12][0-9]|3[01]|0?[1-9])[-/.](?:19|20)[0-9]{2})(?![0-9])"
)
#: An address whose host has a domain.
HOST = r"(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}\.?$"

#: Invented numbers and addresses that the trees are fitted on; each weighs one for every so many documents.
INVENTED = 200
INVENTED_PER_DOCS = 20_000
#: The trees' size.
TREES = 8
DEPTH = 3
#: Among candidates that are not personal data, at most this share may pass.
FALSE_SHARE = 0.01


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    backwards = F.transform(
        F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int")
    )
    weighed = F.transform(
        backwards,
        lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)),
    )
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def strict_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans by kind, then start."""
    length = lambda v: F.char_length(digits(v))
    return F.concat(
        match_spans(text, EMAIL, "email", hint=text.contains("@")),
        match_spans(text, IP, "ip", keep=lambda v: v.rlike(IP_VALUE)),
        match_spans(
            text,
            CARD,
            "card",
            keep=lambda v: F.when(length(v).between(16, 19), passes_luhn(digits(v))).otherwise(False),
            hint=text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"),
        ),
        match_spans(text, PHONE, "phone", keep=lambda v: length(v).between(8, 15), hint=text.contains("+")),
    )


def loose_spans(text: Column) -> Column:
    """Candidates of all generators, in order of their start; they may overlap."""
    found = [
        match_spans(text, LOOSE, "other", hint=text.rlike(r"[0-9]{3}|@|[(\[]at[)\]]")),
        match_spans(text, UNSPACED, "other", hint=text.rlike(r"[0-9]{2}")),
        match_spans(text, THREE_GROUPS, "other", hint=text.rlike(r"[0-9]{3}")),
    ]
    by_start = F.transform(F.array_distinct(F.concat(*found)), lambda s: F.struct(*[s[n].alias(n) for n in ("start", "end", "kind", "value")]))
    return F.sort_array(by_start)


def best_apart(spans: Column) -> Column:
    """Of ``spans`` in order of their start, each with a ``score``, the best of those that overlap; the longer
    one among equals."""
    worth = lambda s: F.struct(s["score"], s["end"] - s["start"])

    def step(kept: Column, span: Column) -> Column:
        last = F.element_at(kept, -1)
        before = F.slice(kept, 1, F.size(kept) - 1)
        return (
            F.when(F.size(kept) == 0, F.array(span))
            .when(last["end"] <= span["start"], F.concat(kept, F.array(span)))
            .when(worth(span) > worth(last), F.concat(before, F.array(span)))
            .otherwise(kept)
        )

    return F.aggregate(spans, F.slice(spans, 1, 0), step)


def before_and_after(text: Column, span: Column) -> tuple[Column, Column]:
    """The characters around a candidate that its features depend on."""
    before = F.substring(text, F.greatest(F.lit(1), span["start"] - 15), F.least(F.lit(16), span["start"]))
    return before, F.substring(text, span["end"] + 1, F.lit(1))


def format_features(value: Column) -> dict[str, Column]:
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    return {
        "length": F.char_length(value).cast("double"),
        "digits": F.char_length(digits(value)).cast("double"),
        "groups": count("[0-9]+"),
        "dots": count(r"\."),
        "spaces": count(r"[\x20-]"),
        "brackets": count(r"[()\[\]]"),
        "letters": count(r"[A-Za-z]"),
        "date": value.rlike(DATE).cast("double"),
        "host": value.rlike(HOST).cast("double"),
    }


def context_features(before: Column, after: Column) -> dict[str, Column]:
    return {
        "cue": before.rlike(CUES).cast("double"),
        "glued": before.rlike(r"[\p{L}0-9=_/-]$").cast("double"),
        "goes_on": after.rlike(r"[\p{L}0-9_]").cast("double"),
    }


def features(text: Column, span: Column) -> dict[str, Column]:
    """Format and context of a candidate as doubles."""
    return format_features(span["value"]) | context_features(*before_and_after(text, span))


def rewritten(span: Column) -> Column:
    """Other forms of a strict phone number or address, as ``array<struct<value, label>>``.

    Label 1 is the same kind of data without its ``+`` or ``@``, 0 something harmless made of the
    same characters: dates, amounts, version and reference numbers, a phone number run together with one
    of them, or a phrase with "(at)".
    """
    value = span["value"]
    number = F.lpad(F.right(digits(value), F.lit(10)), 10, "5")
    d = lambda start, size: F.substring(number, start, size)
    joined = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    two = lambda start, most: F.lpad((d(start, 2).cast("int") % most + 1).cast("string"), 2, "0")
    day, month, year = two(1, 28), two(3, 12), joined("20", d(5, 2))
    private = [
        F.regexp_replace(value, r"^\+", ""),
        F.regexp_replace(value, r"^\+[0-9]+[\x20.-]*", ""),
        joined("(", d(1, 3), ") ", d(4, 3), "-", d(7, 4)),
        joined(d(1, 3), "-", d(4, 3), "-", d(7, 4)),
        joined(d(1, 3), ".", d(4, 3), ".", d(7, 4)),
        joined("0", d(1, 2), " ", d(3, 4), " ", d(7, 4)),
        joined(d(1, 3), "-", d(4, 2), "-", d(6, 4)),
    ]
    harmless = [
        joined(year, "-", month, "-", day),
        joined(day, ".", month, ".", year),
        joined(month, "/", day, "/", year),
        joined(year, "-", month, "-", day, " ", d(7, 2)),
        joined(d(1, 6), ".", d(7, 2)),
        joined("9", d(1, 2), ".", d(3, 1), ".", d(4, 2), ".", d(6, 3)),
        d(1, 8),
        number,
        joined(year, "-", month, "-", day, " ", d(1, 3), "-", d(4, 3), "-", d(7, 4)),
        joined(d(1, 3), "-", d(4, 3), "-", d(7, 4), " ", d(2, 6), ".", d(8, 2)),
        joined("(", d(1, 3), ") ", d(4, 3), "-", d(7, 4), " ", d(2, 5)),
    ]
    name, host = F.substring_index(value, "@", 1), F.regexp_extract(value, "@([A-Za-z0-9-]+)", 1)
    letters = lambda part: F.regexp_replace(part, "[^A-Za-z]", "")
    spelled, phrases = [], []
    # Short and long names on both sides, so that only the host's domain tells them apart.
    for at in (" (at) ", " [at] ", "(at)", "[at]"):
        spelled += [F.replace(value, F.lit("@"), F.lit(at)), joined(letters(name), at, letters(host), ".", F.substring_index(value, ".", -1))]
        phrases += [joined(name, ".", name, ".", name, at, host), joined(letters(name), at, letters(host))]
    forms = lambda values, label: [F.struct(v.alias("value"), F.lit(label).alias("label")) for v in values]
    return F.when(span["kind"] == "phone", F.array(*forms(private, 1.0), *forms(harmless, 0.0))).otherwise(
        F.array(*forms(spelled, 1.0), *forms(phrases, 0.0))
    )


def tree_expression(node, inputs: list[Column]) -> Column:
    """One fitted regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        inputs[split.featureIndex()] <= float(split.threshold()), tree_expression(node.leftChild(), inputs)
    ).otherwise(tree_expression(node.rightChild(), inputs))


def probability(model: GBTClassificationModel, inputs: list[Column]) -> Column:
    margin = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        margin = margin + float(weight) * tree_expression(tree._java_obj.rootNode(), inputs)
    return 1 / (1 + F.exp(-2 * margin))


def invented_sources(spark: SparkSession) -> DataFrame:
    """Made-up phone numbers and addresses as ``before, after, source``, so that trees can be fitted for any table."""
    ids = spark.range(INVENTED).withColumn("hash", F.md5(F.col("id").cast("string")))
    number = F.translate("hash", "abcdef", "234567")
    name = F.translate("hash", "0123456789", "ghijklmnop")
    part = lambda c, start, size: F.substring(c, start, size)
    phone = F.concat(F.lit("+1 "), part(number, 1, 3), F.lit(" "), part(number, 4, 3), F.lit(" "), part(number, 7, 4))
    email = F.concat(part(name, 1, 3), F.lit("."), part(name, 4, 5), F.lit("@"), part(name, 9, 6), F.lit(".org"))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in (("phone", phone), ("email", email))])
    made = ids.select(F.explode(kinds).alias("made")).select("made.*")
    return made.select(F.lit(" ").alias("before"), F.lit(" ").alias("after"), F.struct("kind", "value").alias("source"))


def labelled_candidates(docs: DataFrame, text_column: str) -> DataFrame:
    """Features and ``label`` of candidates from all texts, with ``n``, how many are alike, and ``held``."""
    weight = max(1, docs.count() // INVENTED_PER_DOCS)
    text = F.col(text_column)
    spans = docs.where(text.rlike(r"[0-9]{3}|@")).select(
        text.alias("text"), loose_spans(text).alias("loose"), strict_spans(text).alias("strict")
    )
    names = ("start", "end", "kind", "value")
    same = lambda s: F.struct(*[s[n].alias(n) for n in names])
    sources = F.concat(
        F.transform(F.filter("strict", lambda s: s["kind"].isin("phone", "email")), same),
        F.transform(F.filter("loose", lambda s: ~overlaps_any(s, F.col("strict"))), same),
    )
    before, after = before_and_after(F.col("text"), F.col("source"))
    found = spans.select("text", F.explode(sources).alias("source")).select(
        before.alias("before"), after.alias("after"), F.struct("source.kind", "source.value").alias("source"), F.lit(1).alias("n")
    )
    every = found.unionByName(invented_sources(docs.sparkSession).withColumn("n", F.lit(weight)))
    # A text's own number serves as it is, if a date or part of a longer word shows that it is harmless.
    own = F.col("source.kind") == "other"
    as_it_is = F.array(F.struct(F.col("source.value").alias("value"), F.lit(0.0).alias("label")))
    context = context_features(F.col("before"), F.col("after"))
    forms = every.select(
        *[c.alias(name) for name, c in context.items()],
        own.alias("own"),
        (F.pmod(F.xxhash64("source.value"), F.lit(4)) == 0).alias("held"),
        "n",
        F.explode(F.when(own, as_it_is).otherwise(rewritten(F.col("source")))).alias("form"),
    )
    shape = format_features(F.col("form.value"))
    harmless = (shape["date"] + F.col("glued") + F.col("goes_on")) > 0
    return (
        forms.where(F.when(F.col("own"), harmless).otherwise(F.col("form.value").rlike(f"^(?:{LOOSE})$")))
        .select(*[c.alias(name) for name, c in shape.items()], *context, "form.label", "held", "n")
        .groupBy(*shape, *context, "label", "held")
        .agg(F.sum("n").alias("n"))
    )


def fit_trees(docs: DataFrame, text_column: str) -> tuple[GBTClassificationModel, float]:
    """The trees and the calibrated threshold."""
    rows = labelled_candidates(docs, text_column).repartition(4).persist()
    inputs = [c for c in rows.columns if c not in ("label", "held", "n")]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=16, seed=7, weightCol="n").fit(assembled.where("not held"))
    score = probability(model, [F.col(n) for n in inputs])
    edge = lambda label, share: F.percentile(F.when(F.col("label") == label, score), share, F.col("n"))
    harmless_most, private_least = rows.where("held").agg(edge(0, 1 - FALSE_SHARE), edge(1, FALSE_SHARE)).first()
    rows.unpersist()
    # Between the classes where they are apart; otherwise the harmless ones decide.
    return model, max(harmless_most, (harmless_most + private_least) / 2)


def find_private_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` as ``record`` with ``spans``: strict ones by kind and start, then the trees' own.

    A span has ``kind, start, end, value``; those the trees add have kind ``other`` and overlap neither a
    strict one nor each other. Null and empty texts have none; every row is kept, repeated ones too, texts
    are read whole, and an empty table stays empty.
    """
    model, threshold = fit_trees(docs, text_column)
    text = F.col(text_column)
    found = docs.select(F.struct("*").alias("record"), text.alias("text"), strict_spans(text).alias("strict"))
    score = lambda s: probability(model, list(features(F.col("text"), s).values()))
    free = F.filter(loose_spans(F.col("text")), lambda s: ~overlaps_any(s, F.col("strict")))
    names = ("kind", "start", "end", "value")
    scored = F.transform(free, lambda s: F.struct(*[s[n].alias(n) for n in names], score(s).alias("score")))
    likely = best_apart(F.filter(scored, lambda s: s["score"] > threshold))
    more = F.transform(likely, lambda s: F.struct(*[s[n].alias(n) for n in names]))
    return found.select("record", F.concat("strict", more).alias("spans"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per row of ``documents``: counts, a digest of the strict spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_private_data(docs).select(F.col("record.doc_id").alias("doc_id"), "spans")
    strict = F.filter("spans", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(strict), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
