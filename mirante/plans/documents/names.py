"""Validates municipality names in OCR text, filtering out headings, totals and noise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract, upper

from mirante.functions.columns import classify
from mirante.functions.text import contains_any, trim, strip_accents
from mirante.operators.lookup import filter_containing_any, join_lookup
from mirante.operators.rows import evaluate_once
from mirante.plans.documents.bulletins import extract_scanned_lines
from mirante.session import materialize
from mirante.sources.tables import read_table

# Words used in headings and notes. A name containing one, with or without accents, is rejected unless it exactly
# matches a known municipality.
DENYLIST_WORDS = (
    "TOTAL",
    "MÉDIA",
    "ESTADO",
    "SC",
    "BOLETIM",
    "MENSAL",
    "INDICADOR",
    "CVLI",
    "TAXA",
    "POR",
    "MIL",
    "HABITANTES",
    "ANO",
    "PERÍODO",
    "ROUBO",
    "FURTO",
    "HOMICÍDIO",
    "FEMINICÍDIO",
    "LATROCÍNIO",
    "FONTE",
    "DADOS",
    "SEGURANÇA",
    "PÚBLICA",
    "MORTE",
    "CIVIL",
    "LETAL",
    "INTENCIONAL",
    "CRIME",
    "VIOLENTO",
    "VIOLENTA",
    "NÚMERO",
)


@dataclass(frozen=True)
class Gazetteer:
    """Validates names against a denylist and a single-column municipality lookup table of any size."""

    known_names: DataFrame
    deny_words: Sequence[str] = DENYLIST_WORDS

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Gazetteer:
        """Build a gazetteer using the cities of the monitored weather locations as the known municipalities."""
        return cls(read_table(spark, folder, "weather_locations").select("city_name"))

    def judge(self, names: DataFrame) -> DataFrame:
        """Validate ``name``, adding ``verdict`` and ``valid``. Input names must be distinct and upper-cased.

        An exact match takes precedence over the denylist, since real names contain substrings such as POR and ANO.
        """
        known_names = (
            self.known_names.toDF("name")
            .selectExpr("upper(name) AS name")
            .where("name <> ''")
        )
        is_denied = contains_any(
            "name",
            [
                variant
                for word in self.deny_words
                for variant in (word, strip_accents(word))
            ],
        )
        initial_verdict = classify(
            {"short": "length(name) < 3", "known": "is_known", "denied": is_denied}
        )
        joined = names.join(
            known_names.distinct().withColumn("is_known", lit(True)), "name", "left"
        )
        classified = materialize(
            joined.select(*names.columns, initial_verdict.alias("verdict"))
        )
        substring_matches = filter_containing_any(
            classified.where("verdict IS NULL").select("name"), known_names
        )
        return (
            classified.join(
                substring_matches.withColumn("by_part", lit("contains_known")),
                "name",
                "left",
            )
            .select(
                *names.columns,
                coalesce("verdict", "by_part", lit("unknown")).alias("verdict"),
            )
            .withColumn("valid", col("verdict").isin("known", "contains_known"))
        )

    def municipal(self, lines: DataFrame) -> DataFrame:
        """Filter to lines with a valid ``municipio``. Each distinct name is validated only once."""
        lines = materialize(lines.withColumn("name", upper("municipio")))
        valid_names = (
            self.judge(lines.select("name").distinct()).where("valid").select("name")
        )
        return join_lookup(lines, valid_names, "name", "left_semi").drop("name")


def extract_scanned_names(documents: DataFrame) -> DataFrame:
    """Extract the upper-cased text before each OCR line's first digit, with a ``line_count`` per distinct name."""
    name_prefix = regexp_extract("raw_line", r"\A([^0-9]*+)[0-9]", 1)
    lines = evaluate_once(
        extract_scanned_lines(documents), name=upper(trim(name_prefix))
    ).where("name <> ''")
    return lines.groupBy("name").agg(count("*").alias("line_count"))
