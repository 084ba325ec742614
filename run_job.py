"""Command line of the labelling and trend jobs: ``spark-submit run_job.py --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lexitrend.operators.trends import DEFAULT_YEARS
from lexitrend.plans.from_csv import analyse_corpus, label_articles_from_csv, trend_report_from_csv
from lexitrend.plans.trends import print_trend_report


def arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="run_job.py")
    jobs = parser.add_subparsers(dest="job", required=True)
    label = jobs.add_parser("label-articles", help="give every article of a CSV corpus its topic")
    label.add_argument("corpus", help="CSV files with a header that names title and content")
    label.add_argument("topics", help="CSV topic table: id, terms, weights")
    label.add_argument("output", help="new folder for the CSV files of titles and labels")
    label.add_argument("--rejected", help="new folder for records that are no valid CSV")
    trend = jobs.add_parser("trend-report", help="count CSV headlines per topic and year")
    trend.add_argument("headlines", help="CSV files with a header that names News, Topic and Year")
    trend.add_argument("topics", help="CSV topic table: id, terms, weights")
    trend.add_argument("output", help="new folder for the report")
    trend.add_argument("--years", type=int, nargs="+", default=list(DEFAULT_YEARS))
    analyse = jobs.add_parser("analyse", help="find the topics of a CSV corpus, label its articles and report trends")
    analyse.add_argument("corpus", help="CSV files with article_id, title, content, published_at and ingested_at")
    analyse.add_argument("output", help="new folder for topics (CSV), labelled articles and the report")
    analyse.add_argument("--topics", type=int, default=20, help="number of topics")
    analyse.add_argument("--terms", type=int, default=5, help="terms per topic")
    analyse.add_argument("--seed", type=int, default=1)
    analyse.add_argument("--years", type=int, nargs="+", default=list(DEFAULT_YEARS))
    for job in (label, trend):
        job.add_argument("--legacy", action="store_true", help="use the legacy arithmetic and label format")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    if args.job == "label-articles":
        label_articles_from_csv(spark, args.corpus, args.topics, args.output, args.rejected, args.legacy)
    elif args.job == "trend-report":
        print_trend_report(trend_report_from_csv(spark, args.headlines, args.topics, args.output, args.years, args.legacy))
    else:
        print_trend_report(analyse_corpus(spark, args.corpus, args.output, args.topics, args.terms, args.seed, args.years))


if __name__ == "__main__":
    main()
