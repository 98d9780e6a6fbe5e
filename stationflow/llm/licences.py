"""Recognise licence notices in texts, paragraph by paragraph.

A sparse logistic regression over words and word pairs looks at every paragraph
with a licence word and proposes licence families. It learns from the notices
below, from the licence texts in ``licence_texts`` and from ordinary paragraphs
of the corpus; how likely a family must be is calibrated on ordinary paragraphs
that it has not seen. A proposed family counts once a comparison confirms it:
the paragraph holds one of the licence's names, word by word, or shares enough
runs of six words with its text. All work is done by DataFrame functions and
Spark's own learner.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.frames import stored

UNKNOWN = "unknown"
# Names under which texts grant each family of licences.
NAMES = {
    "apache": ("apache license version 2.0", "apache license 2.0", "apache license", "apache-2.0"),
    "bsd": ("bsd license", "bsd 3-clause license", "bsd 2-clause license", "bsd-3-clause", "bsd-2-clause"),
    "cc-by": ("cc by 4.0", "cc by 3.0", "creative commons attribution 4.0", "creative commons attribution license"),
    "cc-by-nc": ("cc by-nc 4.0", "cc by-nc-sa 4.0", "cc by-nc-nd 4.0", "creative commons attribution-noncommercial"),
    "cc-by-sa": ("cc by-sa 4.0", "cc by-sa 3.0", "creative commons attribution-sharealike"),
    "gpl": ("gnu general public license", "gnu general public license version 3", "gnu general public license version 2", "gpl-3.0", "gpl-2.0", "gplv3", "gplv2"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "lgpl-3.0", "lgpl-2.1"),
    "mit": ("mit license", "mit licence", "expat license"),
    "mpl": ("mozilla public license", "mozilla public license version 2.0", "mpl-2.0"),
    "public-domain": ("cc0 1.0", "creative commons zero", "unlicense", "public domain dedication"),
}
# Sentences that grant a licence, and sentences that speak of licences without naming one.
_GRANTS = (
    "{}",
    "released under the {}",
    "licensed under {}",
    "licensed under the {}",
    "this work is licensed under the {}",
    "this software is distributed under the terms of the {}",
    "you may use this file under the {}",
    "code in this repository is available under the {}",
    "spdx-license-identifier {}",
)
_NO_GRANT = (
    "all rights reserved",
    "you need a driving license",
    "the license of this software has not been chosen",
    "see the license file for details",
    "a software license can be public or private",
    "licensed dealers sell the general version",
    "the public can visit the library",
    "creative writing in common rooms",
)


# Words of which licence texts hold at least one in nearly every paragraph, even where they do not name themselves.
_TEXT_CUES = (
    "binary conditions contributor contributors copies copy copyright damages distribute granted hereby liability liable licensor modification modify "
    "permission permitted program redistribute redistribution redistributions software source terms unencumbered warranties warranty work works"
).split()
_RUN = 6  # words in a run that is compared
_FULL = 10  # runs after which a longer paragraph needs no more evidence


def _words(text: Column) -> Column:
    """Lower-case words of letters, digits, inner points and hyphens."""
    # Possessive, so that words of any number of parts need no stack.
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"), F.lit(0))


def _terms(words: Column | str) -> Column:
    """Words and pairs of neighbouring words."""
    size = F.size(words)
    pairs = F.when(size > 1, F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.array_join(F.slice(words, i, 2), " ")))
    return F.concat(words, F.coalesce(pairs, F.expr("cast(array() as array<string>)")))


def _paragraphs(text: Column) -> Column:
    """Wrapped lines joined: a line break ends a paragraph only after a sentence or beside a line without words."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?:;])\r?\n|\n[^\p{L}\p{N}]*\n")


def _runs(words: Column | str) -> Column:
    """Hashes of all runs of neighbouring words, each once."""
    size = F.size(words)
    runs = F.transform(F.sequence(F.lit(1), size - (_RUN - 1)), lambda i: F.xxhash64(F.slice(words, i, _RUN)))
    return F.when(size >= _RUN, F.array_distinct(runs))


def _licence_texts(spark: SparkSession) -> DataFrame:
    """``(text_family, text)`` of every paragraph of the licence texts; a file's name starts with its family."""
    files = [f for f in resources.files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    texts = [(f.name.split(".")[0], f.read_text("utf-8")) for f in sorted(files, key=lambda f: f.name)]
    return spark.createDataFrame(texts, "text_family string, text string").select("text_family", F.explode(_paragraphs(F.col("text"))).alias("text"))


@dataclass(frozen=True)
class LicenceModel:
    """Families by class number, the terms they are told by, the fitted regression and the calibrated chance."""

    families: tuple[str, ...]
    vectorizer: CountVectorizerModel
    regression: LogisticRegressionModel
    least_chance: float

    def propose(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` (with ``words``) plus ``chances`` by family and ``proposed``, the families likely enough.

        A family's chance is measured against that of no licence alone, so a
        paragraph that grants several licences can name them all.
        """
        terms = F.coalesce(_terms("words"), F.expr("cast(array() as array<string>)"))
        scored = self.regression.transform(self.vectorizer.transform(paragraphs.withColumn("terms", terms)))
        unknown = lambda chances: F.element_at(chances, 1)
        against = F.transform(F.slice("all", 2, len(NAMES)), lambda p: p / (p + unknown(F.col("all"))))
        return (
            scored.withColumn("all", vector_to_array("probability"))
            .withColumn("chances", F.map_from_arrays(F.array(*map(F.lit, self.families[1:])), against))
            .withColumn("proposed", F.map_keys(F.map_filter("chances", lambda _, chance: chance > self.least_chance)))
            .select(*paragraphs.columns, "chances", "proposed")
        )


def _cues() -> list[str]:
    """Words that a paragraph must share with the licence names, or with talk of licences, to be looked at."""
    named = {word for names in NAMES.values() for name in names for word in name.split()}
    return sorted((named - {"by"}) | set(_TEXT_CUES) | {"licence", "licenced", "licences", "license", "licensed", "licenses"})


def _cue_paragraphs(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, row, paragraph, words)`` of every paragraph with a cue, and of every first one, whose ``words`` are else null."""
    has_cue = F.coalesce(F.arrays_overlap("words", F.array(*map(F.lit, _cues()))), F.lit(False))
    return (
        documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), _paragraphs(F.col(text_col)).alias("passages"))
        .select("id", "row", F.posexplode_outer("passages").alias("paragraph", "passage"))
        # Columns out of a generator are computed once, however often they are used.
        .select("id", "row", "paragraph", F.inline_outer(F.array(F.struct(_words(F.col("passage")).alias("words")))))
        .withColumn("words", F.when(has_cue, F.col("words")))
        .where("words is not null or paragraph = 0")
    )


def _named_families() -> Column:
    """Families of which ``words`` hold a name, word by word."""
    text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    found = lambda names: reduce(or_, (F.contains(text, F.lit(f" {name} ")) for name in names))
    return F.array_compact(F.array(*(F.when(found(names), F.lit(family)) for family, names in sorted(NAMES.items()))))


def _with_matches(paragraphs: DataFrame) -> DataFrame:
    """``paragraphs`` (with ``row``, ``paragraph`` and ``words``) plus ``matches``, the families found by comparison.

    A family's text matches with half of the paragraph's runs, or half of
    ``_FULL`` in a longer one, and two at least. Runs that several families
    share count for none. A paragraph copied from a licence text has only that
    text's family, whatever other licences it mentions.
    """
    known = (
        _licence_texts(paragraphs.sparkSession)
        .select("text_family", F.inline_outer(F.array(F.struct(_words(F.col("text")).alias("words")))))
        .select("text_family", F.explode_outer(_runs("words")).alias("run"))
        .groupBy("run")
        .agg(F.min("text_family").alias("text_family"), F.max("text_family").alias("other"))
        .where("text_family = other and run is not null")
        .select("run", "text_family")
    )
    runs = paragraphs.select("row", "paragraph", (F.size("words") - (_RUN - 1)).alias("n_runs"), F.explode_outer(_runs("words")).alias("run"))
    shared = F.size(F.collect_set("run"))
    copied = (
        runs.join(F.broadcast(known), "run")
        .groupBy("row", "paragraph", "n_runs", "text_family")
        .agg(shared.alias("shared"))
        .where(F.col("shared") >= F.greatest(F.lit(2), F.least("n_runs", F.lit(_FULL)) / 2))
        .groupBy("row", "paragraph")
        .agg(F.collect_set("text_family").alias("texts"), F.max(F.col("shared") >= 0.6 * F.col("n_runs")).alias("whole"))
    )
    either = F.array_distinct(F.concat(_named_families(), F.coalesce("texts", F.expr("cast(array() as array<string>)"))))
    return (
        paragraphs.join(copied, ["row", "paragraph"], "left")
        .withColumn("matches", F.when(F.col("whole"), F.col("texts")).otherwise(either))
        .drop("texts", "whole")
    )


def train(documents: DataFrame, max_documents: int = 2000, max_paragraphs: int = 4000, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """Fit on the notices above, the licence texts and ordinary paragraphs of the corpus.

    Ordinary paragraphs have a cue but match no licence. There are at most
    ``max_paragraphs`` of them, from ``max_documents`` documents; hashes choose both.
    Half of them calibrate the model: at most one in a hundred of these would
    be given a family. Cues and vocabulary come from the notices alone, so
    that no text of the corpus can take a word away from them.
    """
    spark = documents.sparkSession
    families = (UNKNOWN, *sorted(NAMES))
    grants = [(grant.format(name), float(families.index(family))) for family, names in NAMES.items() for name in names for grant in _GRANTS]
    sample = documents.select(id_col, text_col).orderBy(F.xxhash64(id_col)).limit(max_documents)
    ordinary = (
        _with_matches(stored(_cue_paragraphs(sample, id_col, text_col).where("words is not null"), "licence-sample"))
        .where(F.size("matches") == 0)
        .select(F.xxhash64("row", "paragraph").alias("order"), "words")
        .orderBy("order")
        .limit(max_paragraphs)
        .select("words", F.lit(0.0).alias("label"), (F.pmod("order", F.lit(2)) == 0).alias("learned"))
    )
    notices = spark.createDataFrame([*grants, *((text, 0.0) for text in _NO_GRANT)], "text string, label double")
    number = F.array_position(F.array(*map(F.lit, families)), F.col("text_family")) - 1
    texts = _licence_texts(spark).select("text", number.cast("double").alias("label"))
    notices = notices.select(_words(F.col("text")).alias("words"), "label").unionByName(
        texts.select(_words(F.col("text")).alias("words"), "label").where(F.size("words") >= _RUN)
    )
    rows = stored(notices.withColumn("learned", F.lit(True)).unionByName(ordinary).coalesce(1), "licence-examples")

    telling = F.exists(F.split("term", " "), lambda w: w.isin(_cues()))
    terms = notices.where("label > 0").select(F.explode_outer(_terms("words")).alias("term")).distinct()
    vocabulary = sorted(r["term"] for r in terms.where(telling).collect())
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features", minTF=1.0).setBinary(True)
    learned = vectorizer.transform(rows.where("learned").withColumn("terms", _terms("words")))
    regression = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60).fit(learned.select("features", "label"))
    draft = LicenceModel(families, vectorizer, regression, 0.0)
    wrong = draft.propose(rows.where("not learned")).agg(F.percentile(F.array_max(F.map_values("chances")), F.lit(0.99))).first()[0]
    return LicenceModel(families, vectorizer, regression, min(max(0.5, wrong or 0.0), 0.9))


def find_licences(documents: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document: the id, ``licences`` and ``notices``.

    ``notices`` lists ``(paragraph, family, probability, confirmed)`` for each
    paragraph that has a licence cue, by place from 0: every family that the
    model proposes and the comparison confirms; or else the likeliest one
    proposed, or ``unknown``. ``licences`` lists the confirmed
    families, sorted. Rows that repeat both id and text come back once; null
    and empty texts have no notices. Other columns are ignored, whatever their
    names.
    """
    judged = model.propose(_cue_paragraphs(documents, id_col, text_col))
    some = F.size("proposed") > 0
    looked_at = F.col("words").isNotNull()
    judged = judged.withColumns({"looked_at": looked_at, "proposed": F.when(looked_at, F.col("proposed"))})
    judged = stored(judged.withColumn("words", F.when(some, F.col("words"))), "judged-paragraphs")
    matched = _with_matches(judged.where(some).select("row", "paragraph", "words").dropDuplicates(["row", "paragraph"])).select("row", "paragraph", "matches")
    confirmed = F.array_intersect("proposed", "matches")
    notice = lambda family, sure: F.struct("paragraph", family.alias("family"), F.element_at("chances", family).alias("probability"), F.lit(sure).alias("confirmed"))
    best = F.array_max(F.map_values("chances"))
    likeliest = F.element_at(F.filter("proposed", lambda f: F.element_at("chances", f) == best), 1)
    unknown = F.struct("paragraph", F.lit(UNKNOWN).alias("family"), (1 - best).alias("probability"), F.lit(False).alias("confirmed"))
    found = (
        F.when(F.size(confirmed) > 0, F.transform(confirmed, lambda f: notice(f, True)))
        .when(some, F.array(notice(likeliest, False)))
        .when(F.col("looked_at"), F.array(unknown))
    )
    return (
        judged.join(matched, ["row", "paragraph"], "left")
        .groupBy("id", "row")
        .agg(F.sort_array(F.flatten(F.collect_set(found))).alias("notices"))
        .select(
            F.col("id").alias(id_col),
            F.array_sort(F.array_distinct(F.transform(F.filter("notices", lambda n: n["confirmed"]), lambda n: n["family"]))).alias("licences"),
            "notices",
        )
    )
