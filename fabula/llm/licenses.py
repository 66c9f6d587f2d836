"""Licence notices in texts, found through a positional index of their rare words.

Each text is reduced to where it uses the words of known notices.  The notices'
rarest words, by how many documents hold them, are looked up in the index of
notices; postings that agree on where the notice would begin are one find.  It
counts if the notice's key phrase stands there too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fabula.llm.tables import stored
from fabula.llm.words import bind, read_documents, whole_text

# Everything but ASCII letters, digits and non-ASCII characters separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices as they stand in files: label, text, and the phrase that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction", "hereby granted free"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted", "without fee"),
    ("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0 international"),
    ("cc0-1.0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]

# Words of notices that any text is full of; they say nothing about licences.
FUNCTION_WORDS = "a and any are by for in into is of or that the this to under use with without 0 1 2 3 4".split()


def notice_postings(spark: SparkSession) -> DataFrame:
    """The index: word, notice, label, place in the notice, and whether it is in the key phrase."""
    rows = []
    for notice, (label, text, key) in enumerate(NOTICES):
        words, wanted = text.split(), key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(wanted)] == wanted)
        rows += [(word, notice, label, i, at <= i < at + len(wanted)) for i, word in enumerate(words)]
    return spark.createDataFrame(rows, "word string, notice int, label string, place int, in_key boolean")


def word_line(text: Column) -> Column:
    """The words of a text in order, each with one space before it and one after the last."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(text, BETWEEN_WORDS, " ")), F.lit(" "))


def spaces(text: Column) -> Column:
    """How many spaces a text has."""
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_columns(line: Column) -> dict[str, Column]:
    """Count, first and last place, and labels of the phrases in a line of words."""
    any_phrase = "|".join(PHRASES)
    n_words = F.when(line == "  ", F.lit(0)).otherwise(spaces(line) - 1).cast("long")
    around = F.split(line, f"(?i) (?=(?:{any_phrase}) )")
    found = F.size(around) > 1
    counts = [F.regexp_count(line, F.lit(f"(?i) {phrase}(?= )")) for phrase in PHRASES]
    labels = F.array(*[F.when(n > 0, F.lit(label)) for n, label in zip(counts, PHRASES.values(), strict=True)])
    return {"n_words": n_words, "n_base": sum(counts[1:], counts[0]).cast("long"),
            "first_word": bind(around, lambda a: F.when(F.size(a) > 1, spaces(F.get(a, F.lit(0))))),
            "last_word": F.when(found, n_words - spaces(F.element_at(around, -1))),
            "base": F.array_compact(labels)}


def find_licenses(docs: DataFrame, seeds: int = 3, least_coverage: float = 0.6) -> DataFrame:
    """Licence phrases and notices in every document.

    ``seeds`` rarest words of each notice are looked up, together with those of
    its key phrase; a find needs the whole key phrase and ``least_coverage``
    of the weight of all of them.  ``score`` is the best find's coverage, 1
    where a phrase names the licence.  Null texts have no words; repeated rows
    and null ids are treated like any other.
    """
    spark = docs.sparkSession
    known = sorted({w for _, text, _ in NOTICES for w in text.split()} - set(FUNCTION_WORDS))
    numbers = [w for w in FUNCTION_WORDS if w.isdigit()]
    line = F.col("line")
    words = F.split(F.lower(F.trim(line)), " ")
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(known + numbers))
    has_known = line.rlike(f"(?i) (?:{'|'.join(map(re.escape, known))}) ")
    texts = stored(docs.select("doc_id", word_line(whole_text()).alias("line"))
                   .select("doc_id", *[c.alias(name) for name, c in phrase_columns(line).items()],
                           F.when(has_known, hits).alias("hits"),
                           F.monotonically_increasing_id().alias("row")))
    used = texts.where("hits is not null").select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    holding = used.groupBy("word", "row").agg(F.lit(1)).groupBy("word").agg(F.count("*").alias("holding"))
    postings = notice_postings(spark).where(~F.col("word").isin([w for w in FUNCTION_WORDS if not w.isdigit()]))
    rarest = Window.partitionBy("notice").orderBy(F.coalesce("holding", F.lit(0)), "place")
    index = (postings.join(holding, "word", "left")
             .withColumn("weight", F.log(1 + F.lit(float(texts.count())) / (1 + F.coalesce("holding", F.lit(0)))))
             .withColumn("rank", F.row_number().over(rarest))
             .where((F.col("rank") <= seeds) | F.col("in_key"))
             .withColumns({"all_weight": F.sum("weight").over(Window.partitionBy("notice")),
                           "all_key": F.sum(F.col("in_key").cast("int")).over(Window.partitionBy("notice"))}))
    finds = (used.join(F.broadcast(index), "word")  # at most one row for each word of the notices above
             .groupBy("row", "label", "notice", (F.col("at") - F.col("place")).alias("begins"))
             .agg((F.sum("weight") / F.first("all_weight")).alias("coverage"),
                  (F.sum(F.col("in_key").cast("int")) == F.first("all_key")).alias("has_key"))
             .where(F.col("has_key") & (F.col("coverage") >= least_coverage))
             .groupBy("row").agg(F.collect_set("label").alias("found"), F.max("coverage").alias("coverage")))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (texts.join(finds, "row", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
                    joined(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
                    F.greatest((F.col("n_base") > 0).cast("double"),
                               F.least(F.lit(1.0), F.coalesce("coverage", F.lit(0.0)))).alias("score")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents table."""
    return find_licenses(read_documents(spark, data_dir))
