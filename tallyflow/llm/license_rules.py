"""License detection by ordered signature rules.

Rules are regular expressions over lower-case words joined by single blanks.
Each rule has keywords and runs only on texts that hold one of them. Where
detections overlap, one that lies inside another is dropped, and of two with
the same extent the rule with the higher priority stays.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.matching import match_spans, running

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose places are always reported, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Label, keywords of which a text must hold one (without a closing blank where a version may follow at once), the license's names, and its short identifier, in words.
LICENSES = (
    ("mit", (" mit ", " expat "), "(?:mit|expat|mit x11)", "mit"),
    ("apache-1.1", (" apache ",), "apache(?: software)?(?: license)?(?: version)? 1 1", "apache 1 1"),
    ("apache-2", (" apache ",), "apache(?: software)?(?: license)?(?: version)? (?:2 0|2)", "apache 2 0"),
    ("bsd-2-clause", (" bsd ", " freebsd "), "(?:simplified bsd|freebsd|bsd 2 clause|two clause bsd|2 clause bsd)", "bsd 2 clause"),
    ("bsd-3-clause", (" bsd ",), "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|three clause bsd|3 clause bsd)", "bsd 3 clause"),
    ("bsd-4-clause", (" bsd ",), "(?:original bsd|bsd 4 clause|four clause bsd|4 clause bsd)", "bsd 4 clause"),
    ("0bsd", (" bsd ", " 0bsd "), "(?:zero clause bsd|bsd zero clause|0bsd)", "0bsd"),
    ("isc", (" isc ", " internet systems consortium "), "(?:isc|internet systems consortium)", "isc"),
    ("gpl-1", (" gpl", " general public "), "(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?1(?: 0)?", "gpl 1 0(?: only| or later)?"),
    ("gpl-2", (" gpl", " general public "), "(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?2(?: 0)?", "gpl 2 0(?: only| or later)?"),
    ("gpl-3", (" gpl", " general public "), "(?:gnu )?(?:gpl|general public license)(?: version| v)? ?v?3(?: 0)?", "gpl 3 0(?: only| or later)?"),
    ("lgpl-2", (" lgpl", " general public "), "(?:gnu )?(?:lgpl|library general public license)(?: version| v)? ?v?2(?: 0)?", "lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", (" lgpl", " general public "), "(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?2 1", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", (" lgpl", " general public "), "(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?v?3(?: 0)?", "lgpl 3 0(?: only| or later)?"),
    ("agpl-3", (" agpl", " affero "), "(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?v?3(?: 0)?", "agpl 3 0(?: only| or later)?"),
    ("mpl-1.1", (" mpl", " mozilla "), "(?:mpl|mozilla public license)(?: version| v)? ?v?1 1", "mpl 1 1"),
    ("mpl-2", (" mpl", " mozilla "), "(?:mpl|mozilla public license)(?: version| v)? ?v?2(?: 0)?", "mpl 2 0"),
    ("epl-1", (" epl", " eclipse "), "(?:epl|eclipse public license)(?: version| v)? ?v?1(?: 0)?", "epl 1 0"),
    ("epl-2", (" epl", " eclipse "), "(?:epl|eclipse public license)(?: version| v)? ?v?2(?: 0)?", "epl 2 0"),
    ("cddl-1", (" cddl",), "cddl(?: version| v)? ?v?1(?: 0)?", "cddl 1 0"),
    ("eupl-1.2", (" eupl",), "eupl(?: version| v)? ?v?1 2", "eupl 1 2"),
    ("artistic-2", (" artistic ",), "artistic(?: license)?(?: version)? 2(?: 0)?", "artistic 2 0"),
    ("boost-1", (" boost ", " bsl "), "boost software(?: license)?(?: version)?(?: 1 0)?", "bsl 1 0"),
    ("unlicense", (" unlicense ",), "unlicense", "unlicense"),
    ("wtfpl", (" wtfpl ",), "wtfpl", "wtfpl"),
    ("zlib", (" zlib ",), "(?:zlib libpng|zlib)", "zlib"),
    ("postgresql", (" postgresql ",), "postgresql", "postgresql"),
    ("python-2", (" python ", " psf "), "(?:psf|python software foundation|python)(?: license)?(?: version)? 2(?: 0)?", "python 2 0"),
    ("php-3", (" php ",), "php(?: license)?(?: version)? 3(?: 0| 01)?", "php 3 0(?:1)?"),
    ("ofl-1.1", (" ofl ", " open font "), "(?:sil )?(?:ofl|open font license)(?: version)? 1 1", "ofl 1 1"),
    ("odbl-1", (" odbl", " open database "), "(?:odbl|open database license)(?: version| v)? ?v?1(?: 0)?", "odbl 1 0"),
    ("ms-pl", (" microsoft public ", " ms pl "), "microsoft public", "ms pl"),
    ("ms-rl", (" microsoft reciprocal ", " ms rl "), "microsoft reciprocal", "ms rl"),
    ("cc0", (" cc0 ", " creative commons zero "), "(?:cc0|creative commons zero)(?: 1 0)?", "cc0 1 0"),
    ("cc-by", (" cc by ",), "cc by(?: [1-4] [05])?(?! (?:nc|nd|sa))", "cc by [1-4] [05]"),
    ("cc-by-sa", (" cc by ",), "cc by sa(?: [1-4] [05])?", "cc by sa [1-4] [05]"),
    ("cc-by-nd", (" cc by ",), "cc by nd(?: [1-4] [05])?", "cc by nd [1-4] [05]"),
    ("cc-by-nc", (" cc by ",), "cc by nc(?: [1-4] [05])?(?! (?:nd|sa))", "cc by nc [1-4] [05]"),
    ("cc-by-nc-sa", (" cc by ",), "cc by nc sa(?: [1-4] [05])?", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", (" cc by ",), "cc by nc nd(?: [1-4] [05])?", "cc by nc nd [1-4] [05]"),
    # Without a version or variant; where one follows, the longer detection stays.
    ("apache", (" apache ",), "apache(?! licen[cs]e(?: version)? [12]\\x20)(?: software)?", "apache"),
    ("bsd", (" bsd ",), "bsd(?: style)?", "bsd"),
    ("gpl", (" gpl", " general public "), "(?:gnu )?(?:gpl|general public license)", "gpl"),
    ("lgpl", (" lgpl", " general public "), "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)", "lgpl"),
    ("agpl", (" agpl", " affero "), "(?:gnu )?(?:agpl|affero general public license)", "agpl"),
    ("mpl", (" mpl", " mozilla "), "(?:mpl|mozilla public license)", "mpl"),
    ("epl", (" epl", " eclipse "), "(?:epl|eclipse public license)", "epl"),
)

VERSION = "(?: version| v)? ?v?"
NON_COMMERCIAL, SHARE_ALIKE, NO_DERIVATIVES = "non ?commercial", "share ?alike", "no ?deriv(?:ative)?s?(?: works)?"
CC = "creative commons attribution"
FSF = "general public license as published by the free software foundation(?: either)? version"

# Full names and sentences that identify a license on their own: label, keyword, expression, priority, certainty.
SENTENCES = (
    ("apache-1.1", " apache ", "apache(?: software)? license" + VERSION + "1 1", 2, 0.8),
    # With "version" and without "software" it is one of PHRASES.
    ("apache-2", " apache ", "apache (?:software license" + VERSION + "|license(?: v)? ?v?)2(?: 0)?", 2, 0.8),
    ("gpl-1", " general public ", "gnu general public license" + VERSION + "1(?: 0)?", 2, 0.8),
    ("gpl-2", " general public ", "gnu general public license" + VERSION + "2(?: 0)?", 2, 0.8),
    ("gpl-3", " general public ", "gnu general public license" + VERSION + "3(?: 0)?", 2, 0.8),
    ("gpl", " general public ", "gnu general public license", 1, 0.7),
    ("lgpl-2", " general public ", "(?:gnu )?library general public license" + VERSION + "2(?: 0)?", 2, 0.8),
    ("lgpl-2.1", " general public ", "(?:gnu )?lesser general public license" + VERSION + "2 1", 2, 0.8),
    ("lgpl-3", " general public ", "(?:gnu )?lesser general public license" + VERSION + "3(?: 0)?", 2, 0.8),
    ("lgpl", " general public ", "(?:gnu )?(?:lesser|library) general public license", 1, 0.7),
    ("agpl-3", " affero ", "(?:gnu )?affero general public license" + VERSION + "3(?: 0)?", 2, 0.8),
    ("agpl", " affero ", "(?:gnu )?affero general public license", 1, 0.7),
    ("mpl-1.1", " mozilla ", "mozilla public license" + VERSION + "1 1", 2, 0.8),
    ("mpl-2", " mozilla ", "mozilla public license" + VERSION + "2(?: 0)?", 2, 0.8),
    ("mpl", " mozilla ", "mozilla public license", 1, 0.7),
    ("epl-1", " eclipse ", "eclipse public license" + VERSION + "1(?: 0)?", 2, 0.8),
    ("epl-2", " eclipse ", "eclipse public license" + VERSION + "2(?: 0)?", 2, 0.8),
    ("epl", " eclipse ", "eclipse public license", 1, 0.7),
    ("gpl-2", " general public ", f"under the terms of the gnu {FSF} 2", 5, 1.0),
    ("gpl-3", " general public ", f"under the terms of the gnu {FSF} 3", 5, 1.0),
    ("lgpl-2", " general public ", f"under the terms of the gnu library {FSF} 2", 5, 1.0),
    ("lgpl-2.1", " general public ", f"under the terms of the gnu lesser {FSF} 2 1", 5, 1.0),
    ("lgpl-3", " general public ", f"under the terms of the gnu lesser {FSF} 3", 5, 1.0),
    ("agpl-3", " affero ", f"under the terms of the gnu affero {FSF} 3", 5, 1.0),
    ("cc-by", " creative commons ", f"{CC}(?! (?:non ?commercial|share ?alike|no ?deriv))(?: [1-4] [05])?", 3, 0.9),
    ("cc-by-sa", " creative commons ", f"{CC} {SHARE_ALIKE}(?: [1-4] [05])?", 3, 0.9),
    ("cc-by-nd", " creative commons ", f"{CC} {NO_DERIVATIVES}(?: [1-4] [05])?", 3, 0.9),
    ("cc-by-nc", " creative commons ", f"{CC} {NON_COMMERCIAL}(?! (?:share ?alike|no ?deriv))(?: [1-4] [05])?", 3, 0.9),
    ("cc-by-nc-sa", " creative commons ", f"{CC} {NON_COMMERCIAL} {SHARE_ALIKE}(?: [1-4] [05])?", 3, 0.9),
    ("cc-by-nc-nd", " creative commons ", f"{CC} {NON_COMMERCIAL} {NO_DERIVATIVES}(?: [1-4] [05])?", 3, 0.9),
    ("mit", " permission is hereby granted ",
     "permission is hereby granted free of charge to any person obtaining a copy of this software", 5, 1.0),
    ("boost-1", " permission is hereby granted ",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", 5, 1.0),
    ("isc", " permission to use copy modify ",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided", 5, 1.0),
    ("0bsd", " permission to use copy modify ",
     "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)", 5, 1.0),
    ("postgresql", " permission to use copy modify ",
     "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement", 5, 1.0),
    ("bsd", " redistribution and use in source and binary forms ",
     "redistribution and use in source and binary forms with or without modification are permitted", 4, 0.9),
    ("bsd-3-clause", " may be used to endorse or promote products ",
     r"neither the name of(?: [^\x20]+){1,12}? contributors may be used to endorse or promote products", 5, 1.0),
    ("bsd-4-clause", " all advertising materials mentioning ",
     "all advertising materials mentioning features or use of this software must display", 5, 1.0),
    ("zlib", " in no event will the authors be held liable ",
     "in no event will the authors be held liable for any damages arising from the use of this software", 5, 1.0),
    ("unlicense", " free and unencumbered software ", "free and unencumbered software released into the public domain", 5, 1.0),
    ("apache-2", " each contributor hereby grants to you ",
     "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual", 5, 1.0),
)

# How texts refer to a license: expression around its name, priority, certainty. {name} and {id} are filled in.
REFERENCES = (
    ("spdx license identifier {id}", 5, 1.0),
    ("(?:licensed|released|distributed|available|provided|published|covered)(?: to you)? under(?: the)?(?: terms of)?(?: the)? {name}", 4, 1.0),
    ("(?:subject to|governed by|under)(?: the)?(?: terms of)?(?: the)? {name} licen[cs]e", 3, 0.9),
    ("licen[cs]e(?:d)? (?:is )?{name}", 2, 0.8),
    ("{name} licen[cs]e", 1, 0.7),
)


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    certainty: float


RULES = (
    "array<struct<rule: int, label: string, keywords: array<string>, pattern: string, priority: int, certainty: double>>"
)


def build_rules() -> list[Rule]:
    """The rules in order: every license in every form of reference, then full names and sentences."""
    references = [
        Rule(label, keywords, r"(?<=\x20)" + form.format(name=name, id=short) + r"(?=\x20)", priority, certainty)
        for form, priority, certainty in REFERENCES
        for label, keywords, name, short in LICENSES
    ]
    return references + [
        Rule(label, (keyword,), rf"(?<=\x20){pattern}(?=\x20)", priority, certainty)
        for label, keyword, pattern, priority, certainty in SENTENCES
    ]


def words_of(text: Column) -> Column:
    """Words of a text in lower case (A to Z only), each between single blanks."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    words = F.trim(F.regexp_replace(lower, BETWEEN_WORDS, " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def count_blanks(words: Column) -> Column:
    return F.char_length(words) - F.char_length(F.replace(words, F.lit(" ")))


def count_words(words: Column) -> Column:
    """Words of a text between single blanks."""
    return F.greatest(count_blanks(words) - 1, F.lit(0)).cast("long")


def detections(words: Column) -> Column:
    """All matches of all rules: start, end, label, priority, certainty, rule."""
    listed = [{"rule": n, **rule._asdict()} for n, rule in enumerate(build_rules())]
    # One literal, which Spark reads once.
    rules = F.from_json(F.lit(json.dumps(listed)), RULES)
    gated = F.filter(rules, lambda r: F.exists(r["keywords"], lambda k: F.contains(words, k)))
    return F.flatten(F.transform(gated, lambda r: F.transform(
        match_spans(words, r["pattern"]),
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label"),
            r["priority"].alias("priority"), r["certainty"].alias("certainty"), r["rule"].alias("rule"),
        ),
    )))


def unsuppressed(found: Column) -> Column:
    """Detections that lie in no longer one, nor in one as long of higher priority or, if equal, of an earlier rule."""
    # In this order whatever holds a detection comes before it.
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), (-d["priority"]).alias("rank"), d["rule"].alias("rule"), d.alias("found")
    )))
    furthest = running(F.transform(ordered, lambda d: d["found"]["end"]), F.greatest)
    before = F.slice(F.concat(F.array(F.lit(-1).cast("long")), furthest), F.lit(1), F.size(found))
    judged = F.zip_with(ordered, before, lambda d, end: F.struct(d["found"].alias("found"), (d["found"]["end"] > end).alias("stays")))
    return F.transform(F.filter(judged, lambda d: d["stays"]), lambda d: d["found"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each row of ``docs`` (``doc_id``, ``text``) refers to.

    Returns ``doc_id``, ``n_words``, ``places`` (start and end word and label of
    each phrase of ``PHRASES``) and ``detections`` (start and end in the blank-
    separated words, label, priority, certainty, rule).

    Null and empty texts have no words and no licenses; a null id stays null;
    repeated rows are each reported; other columns are ignored; an empty table
    gives no rows.
    """
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.col("text")).alias("words"))

    def places(phrase: str, label: str) -> Column:
        return F.transform(
            match_spans(F.col("words"), rf"(?<=\x20){phrase}(?=\x20)", count_blanks),
            lambda s: F.struct(
                # The first word has a blank before it, too.
                (s["start"] - 1).alias("start"),
                F.lit(phrase.count(" ") + 1).alias("words"), F.lit(label).alias("label"),
            ),
        )

    def any_of(keywords: set[str]) -> Column:
        return F.col("words").rlike("|".join(sorted(keywords)).replace(" ", r"\x20"))

    # A reference holds a keyword and one of these words, a sentence its keyword; most texts end here.
    refers = F.col("words").rlike(r"licen[cs]e|\x20under\x20") & any_of({k for _, keywords, _, _ in LICENSES for k in keywords})
    applies = refers | any_of({keyword for _, keyword, _, _, _ in SENTENCES})
    found = words.select(
        "doc_id",
        count_words(F.col("words")).alias("n_words"),
        F.concat(*[places(*p) for p in PHRASES]).alias("places"),
        F.when(applies, detections(F.col("words"))).otherwise(F.array()).alias("found"),
    )
    return found.select("doc_id", "n_words", "places", unsuppressed(F.col("found")).alias("detections"))
