"""Command line: run the dataset build.

    python -m ledeworks --input hdfs:///landing/page_xml --output hdfs:///datasets/wiki \\
        --lexicon hdfs:///ref/lexicon --stop-words hdfs:///ref/stop_words

On a cluster, ship the package with ``--py-files`` and pass this file to
``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledeworks.plans.build import build_dataset, example_options


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="ledeworks", description="Build summary, lemma and vocabulary outputs.")
    p.add_argument("--input", required=True, help="raw record table, or dump folder with --dump")
    p.add_argument("--output", required=True, help="output base folder")
    p.add_argument("--lexicon", required=True)
    p.add_argument("--stop-words", required=True)
    p.add_argument("--dump", action="store_true", help="input is a folder of .xml / .xml.bz2 dump files")
    p.add_argument("--pages-name", default="wiki_summary_dataset")
    p.add_argument("--lemmatized-name", default="lemmatized_summary_dataset")
    p.add_argument("--vocabulary-name", default="vocabulary")
    p.add_argument("--no-body", action="store_true", help="leave every body empty")
    p.add_argument("--newline-replacement", default=" ", help="literal replacement for newlines")
    p.add_argument("--keep-newlines", action="store_true")
    p.add_argument("--resume", action="store_true", help="keep finished outputs of a stopped run")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("ledeworks").getOrCreate()
    options = example_options(
        a.input, a.output,
        pages_name=a.pages_name or None, lemmatized_name=a.lemmatized_name or None,
        vocabulary_name=a.vocabulary_name or None, keep_body=not a.no_body,
        newline_replacement=None if a.keep_newlines else a.newline_replacement,
        input_format="dump" if a.dump else "records", lexicon=a.lexicon, stop_words=a.stop_words,
    )
    build_dataset(spark, options, resume=a.resume).report.show(truncate=False)


if __name__ == "__main__":
    main()
