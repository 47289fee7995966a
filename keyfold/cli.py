"""Run a whole text job from the command line, for example with ``spark-submit``.

    spark-submit --py-files keyfold.zip keyfold/cli.py top5-totals --input 'hdfs:///in/counts/*' --output hdfs:///out/top5
    python -m keyfold product-location-sets --transactions in/tx --users in/users --output out/sets

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and every other
setting come from ``spark-submit`` or the cluster's defaults.
"""

from __future__ import annotations

import argparse

from keyfold.plans import jobs

# Jobs reading one text source: name -> function of (spark, input, output).
SINGLE_SOURCE = {
    "top-scores-distinct": jobs.run_top_scores_distinct,
    "top-score-rows": jobs.run_top_score_rows,
    "top-score-groups": jobs.run_top_score_groups,
    "top-totals-distinct": jobs.run_top_totals_distinct,
    "name-score-totals": jobs.run_name_score_totals,
    "top5-totals": jobs.run_top5_totals,
    "series-secondary-sort": jobs.run_series_secondary_sort,
}

# Jobs reading transaction and user text: name -> function of (spark, transactions, users, output).
TWO_SOURCES = {
    "product-location-sets": jobs.run_product_location_sets,
    "product-location-counts": jobs.run_product_location_counts,
    "product-buyer-counts": jobs.run_product_buyer_counts,
    "product-known-location-counts": jobs.run_product_known_location_counts,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keyfold", description="Run a whole text job.")
    sub = p.add_subparsers(dest="job", required=True)
    for name in SINGLE_SOURCE:
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="a file, a folder or a glob of text files")
        s.add_argument("--output", required=True, help="a folder that does not exist yet")
    for name in TWO_SOURCES:
        s = sub.add_parser(name)
        s.add_argument("--transactions", required=True, help="transaction text files")
        s.add_argument("--users", required=True, help="user text files")
        s.add_argument("--output", required=True, help="a folder that does not exist yet")
    return p


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"keyfold {args.job}").getOrCreate()
    if args.job in SINGLE_SOURCE:
        SINGLE_SOURCE[args.job](spark, args.input, args.output)
    else:
        TWO_SOURCES[args.job](spark, args.transactions, args.users, args.output)


if __name__ == "__main__":
    main()
