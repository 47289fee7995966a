"""Items that share owners: which products the buyers of a product also bought.

Counting shared owners needs every pair of items that one owner holds, which grows with the square of an
owner's items. Two steps keep that in bounds without leaving an owner out:

* The few owners with the most items are never expanded. Each item carries one bit for each of them, so
  what two items share among them is the number of common bits. Items with the same bits differ only in
  their number of owners, so a handful of the smallest ones stands for all.
* The items of any other large owner are cut into parts, and each part meets all items in a task of its own.

Pairs are many more than the rows they come from, so they move once: an item travels with the list of those
of its owner's items that have more owners, to the task that counts all its pairs. No item has long lists
there, since those with many owners have few others above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.sources.workspace import staged

#: Owners described by bits instead of pairs: at most this many, each with at least so many items.
WIDE_OWNERS, WIDE_ITEMS = 10, 500
#: Items of an owner that one task pairs with all others of that owner.
PART_ITEMS = 1000


def wide_owners(held: DataFrame) -> list:
    """The owners with the most items in ``held`` (distinct ``owner, item``), at most WIDE_OWNERS."""
    sizes = held.groupBy("owner").agg(F.count("*").alias("n")).where(F.col("n") >= WIDE_ITEMS)
    return [row.owner for row in sizes.orderBy(F.desc("n"), "owner").limit(WIDE_OWNERS).collect()]


def owner_bits(owners: list) -> Column:
    """One bit for an owner of the list, 0 for all others."""
    bits = F.lit(0)
    for place, owner in enumerate(owners):
        bits = F.when(F.col("owner") == F.lit(owner), F.lit(1 << place)).otherwise(bits)
    return bits


def known(item: Column, n_owners: Column, bits: Column) -> Column:
    """What pairs need of an item; the fewer owners, the smaller."""
    return F.struct((n_owners * (1 << WIDE_OWNERS) + bits).alias("size"), item.alias("item"))


def owners_of(size: Column) -> Column:
    return F.floor(size / (1 << WIDE_OWNERS))


def met_items(held: DataFrame) -> DataFrame:
    """``a, a_size, others, sizes``: for each row of ``held`` (``owner, known``) its owner's items above it."""
    sizes = held.groupBy("owner").agg(F.ceil(F.count("*") / PART_ITEMS).cast("int").alias("parts")).where("parts > 1")
    sizes = F.broadcast(sizes)  # At most one owner for every PART_ITEMS rows.
    whole = held.join(sizes, "owner", "left_anti").groupBy("owner").agg(F.collect_list("known").alias("others"))
    dealt = held.join(sizes, "owner")
    part = F.pmod(F.xxhash64("known.item"), F.col("parts")).cast("int")
    lists = dealt.groupBy("owner", part.alias("part")).agg(F.collect_list("known").alias("others"))
    each = dealt.select("owner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "known")
    met = whole.select(F.explode("others").alias("known"), "others").unionByName(each.join(lists, ["owner", "part"]).select("known", "others"))
    above = met.select("known", F.filter("others", lambda o: o > F.col("known")).alias("others"))
    return above.where(F.size("others") > 0).select(
        F.col("known.item").alias("a"),
        F.col("known.size").alias("a_size"),
        F.col("others.item").alias("others"),
        F.col("others.size").alias("sizes"),
    )


def common_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseAND(F.col(b)))


def smallest_by_bits(items: DataFrame, n: int) -> DataFrame:
    """``a, b`` as :func:`known`: for each item and each number of common bits, the ``n`` partners with fewest owners.

    Among partners with equally many common bits these have the highest overlap, so no other item that
    shares only wide owners can be among the best ``n``.
    """
    marked = items.where("bits <> 0")
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("n_owners", "item"))
    # One more than asked for, as an item can stand among its own partners.
    few = marked.withColumn("place", first("bits")).where(F.col("place") <= n + 1).drop("place")
    kinds = marked.select("bits").distinct()
    places = F.array(*[F.when(F.col("bits").bitwiseAND(1 << k) != 0, F.lit(k)) for k in range(WIDE_OWNERS)])
    with_place = lambda df: df.withColumn("owner", F.explode(F.array_compact(places)))
    met = (
        with_place(kinds).select("owner", F.col("bits").alias("kind"))
        .join(with_place(few), "owner")
        .select("kind", "item", "bits", "n_owners")
        .distinct()
        .withColumn("shared", common_bits("kind", "bits"))
    )
    best = met.withColumn("place", first("kind", "shared")).where(F.col("place") <= n + 1)
    own = known(F.col("item"), F.col("n_owners"), F.col("bits"))
    partners = best.select(F.col("kind").alias("bits"), own.alias("b"))
    return marked.select("bits", own.alias("a")).join(partners, "bits").where("a.item <> b.item").select("a", "b")


def held_items(df: DataFrame, owner: str, item: str) -> DataFrame:
    """Distinct ``owner, item``, written once for several uses; rows without either are left out."""
    return staged(df.select(F.col(owner).alias("owner"), F.col(item).alias("item")).dropna().distinct(), "held_items")


def top_companions(df: DataFrame, owner: str, item: str, n: int = 5, held: DataFrame | None = None) -> DataFrame:
    """For every item the ``n`` others whose owners overlap most with its own.

    ``overlap`` is the number of common owners (``n_shared``, at least 1) divided by the number of owners
    of either. Returns ``item, rank, other, n_shared, overlap``; ties go to the smaller ``other``. An owner
    holds an item if any row names both; rows without either are left out. ``held`` may give the
    :func:`held_items` of ``df`` if they are at hand.
    """
    held = held or held_items(df, owner, item)
    wide = wide_owners(held)
    bits = owner_bits(wide)
    counted = held.groupBy("item").agg(F.count("*").alias("n_owners"), F.bit_or(bits).alias("bits"))
    # Numbers in the order of the names are shorter than these and settle ties alike.
    items = staged(counted.orderBy("item").withColumn("id", F.monotonically_increasing_id()), "items")
    numbered = items.select(F.col("id").alias("item"), "n_owners", "bits")

    few = held.where(bits == 0).join(items, "item").select("owner", known(F.col("id"), F.col("n_owners"), F.col("bits")).alias("known"))
    ordered = smallest_by_bits(numbered, n).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    listed = ordered.select(
        F.col("a.item").alias("a"), F.col("a.size").alias("a_size"), F.array("b.item").alias("others"), F.array("b.size").alias("sizes"), F.lit(0).alias("n")
    )
    met = met_items(few).withColumn("n", F.lit(1)).unionByName(listed).repartition("a")
    # All pairs of an item with those above it are in one partition now, so they are counted where they are.
    pairs = (
        met.select("a", "a_size", "n", F.explode(F.arrays_zip("others", "sizes")).alias("b"))
        .groupBy("a", "a_size", F.col("b.others").alias("b"), F.col("b.sizes").alias("b_size"))
        .agg(F.sum("n").alias("n"))
    )
    wide_bits = F.bit_count(F.col("a_size").bitwiseAND(F.col("b_size")).bitwiseAND(F.lit((1 << WIDE_OWNERS) - 1)))
    shared = pairs.select("a", "b", (F.col("n") + wide_bits).alias("n_shared"), (owners_of(F.col("a_size")) + owners_of(F.col("b_size"))).alias("both"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other"))))
    directed = shared.select(ways.alias("way"), "n_shared", (F.col("both") - F.col("n_shared")).alias("either")).select("way.*", "n_shared", "either")
    # Twenty decimals tell any two fractions of fewer than ten billion owners apart.
    exact = F.col("n_shared").cast("decimal(38,20)") / F.col("either").cast("decimal(18,0)")
    best = Window.partitionBy("item").orderBy(exact.desc(), "other")
    ranked = directed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    name = lambda number, to: items.select(F.col("id").alias(number), F.col("item").alias(to))
    return (
        ranked.withColumnsRenamed({"item": "item_id", "other": "other_id"})
        .join(name("item_id", "item"), "item_id")
        .join(name("other_id", "other"), "other_id")
        .select("item", "rank", "other", "n_shared", (F.col("n_shared") / F.col("either")).alias("overlap"))
    )


def top_offers(
    df: DataFrame, owner: str, item: str, companions: DataFrame, n: int = 5, held: DataFrame | None = None
) -> DataFrame:
    """For every owner up to ``n`` items not held yet that are companions of the most items held.

    ``companions`` comes from :func:`top_companions`. Returns ``owner, rank, item, n_votes``; ties go to the
    smaller sum of companion ranks, then to the smaller item. ``held`` is as in :func:`top_companions`.
    """
    held = held or held_items(df, owner, item)
    others = F.sort_array(F.collect_list(F.struct("rank", "other")))["other"]
    lists = companions.groupBy("item").agg(others.alias("others"))
    # A held item stands at place 0 before its companions, so one move by owner shows both votes and what is held.
    # Rows that a merge leaves in order of their item repeat its list, which the shuffle's compression shrinks.
    votes = (
        held.join(lists.hint("merge"), "item", "left")
        .select("owner", F.concat(F.array("item"), F.coalesce("others", F.array())).alias("listed"))
        .repartition("owner")
        .select("owner", F.posexplode("listed").alias("place", "item"))
        .groupBy("owner", "item")
        .agg(F.count("*").alias("n_votes"), F.sum("place").alias("places"), F.min("place").alias("least"))
    )
    best = Window.partitionBy("owner").orderBy(F.desc("n_votes"), "places", "item")
    return (
        votes.where("least > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("owner", "rank", "item", "n_votes")
    )
