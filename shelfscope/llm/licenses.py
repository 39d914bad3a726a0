"""License scans: ordered signature rules over the words of a text.

A rule is a regular expression over lower-case words, with gate words that are
looked for before it is tried, a priority and a confidence. Every form that the
expression matches holds a gate word, joined forms such as "gplv2" too. Most texts
hold none of the gate words and stop at that test. Where several detections cover the
same words, containment decides: a detection inside a longer one is dropped,
and of detections of the same words the one with the smaller priority number
stays. Phrase rules (``PHRASES``) are always reported.

Null and empty texts have no words and no detection. Every input row gives one
output row; ids are not looked at, so repeated rows and null ids are harmless.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import let
from shelfscope.llm.words import plain_words

#: Phrases that name a license by themselves: label, words that must be present, phrase.
PHRASES = [
    ("mit", ["mit", "license"], "under the mit license"),
    ("apache-2", ["apache", "license"], "apache license version 2"),
    ("cc-by-nc", ["cc", "nc"], "cc by nc"),
]

#: Label, words of which every form of the name holds one, and how the license is named in words.
NAMES = [
    ("0bsd", "0bsd zero", r"0bsd|bsd zero clause"),
    ("afl-3", "academic", r"academic free license( version| v)? 3( 0)?"),
    ("agpl-3", "affero", r"(gnu )?affero general public license( version| v)? ?3( 0)?"),
    ("agpl-3", "agpl agpl3 agplv3 agplversion", r"(gnu )?agpl ?(v|version )?3( 0)?"),
    ("apache-1.1", "apache", r"apache( software)? license( version| v)? 1 1"),
    ("apache-2", "apache apache2", r"apache( software)?( license)?( version| v)? ?2( 0)?"),
    ("artistic-2", "artistic", r"artistic license( version| v)? ?2( 0)?"),
    ("blueoak-1", "oak", r"blue oak model license( version| v)? 1( 0 0)?"),
    ("bsd-2-clause", "bsd", r"(simplified |freebsd )?bsd 2 clause|2 clause bsd|simplified bsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd|(new|modified|revised) bsd"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|4 clause bsd|original bsd"),
    ("bsl-1", "boost", r"boost software license( version| v)? ?1( 0)?"),
    ("bsl-1.1", "business", r"business source license( version| v)? ?1 1"),
    ("cc-by", "cc", r"cc by( [1-4] [05])?(?! (nc|nd|sa))"),
    ("cc-by", "creative", r"creative commons attribution( [1-4] [05])?(?! (non|no|share))"),
    ("cc-by-nc", "cc", r"cc by nc( [1-4] [05])?(?! (nd|sa))"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial( [1-4] [05])?(?! (no|share))"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd( [1-4] [05])?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike( [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd( [1-4] [05])?"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(ative)?s( [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa( [1-4] [05])?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike( [1-4] [05])?"),
    ("cc0-1", "cc0", r"cc0( 1( 0)?)?( universal)?"),
    ("cddl-1", "cddl cddl1", r"cddl( version| v)? ?1( [01])?"),
    ("cddl-1", "distribution", r"common development and distribution license( version| v)? ?1( [01])?"),
    ("cecill-2.1", "cecill cecill2", r"cecill( version| v)? ?2 1"),
    ("cpl-1", "common", r"common public license( version| v)? ?1( 0)?"),
    ("ecl-2", "educational", r"educational community license( version| v)? ?2( 0)?"),
    ("epl-1", "eclipse", r"eclipse public license( version| v)? ?1( 0)?"),
    ("epl-2", "eclipse", r"eclipse public license( version| v)? ?2( 0)?"),
    ("eupl-1.2", "eupl eupl1", r"eupl( version| v)? ?1 2"),
    ("gfdl-1.3", "documentation", r"(gnu )?free documentation license( version| v)? 1 3"),
    ("gpl-2", "gpl gpl2 gplv2 gplversion", r"(gnu )?gpl ?(v|version )?2( 0)?"),
    ("gpl-2", "gnu", r"gnu general public license( version| v)? ?2( 0)?"),
    ("gpl-3", "gpl gpl3 gplv3 gplversion", r"(gnu )?gpl ?(v|version )?3( 0)?"),
    ("gpl-3", "gnu", r"gnu general public license( version| v)? ?3( 0)?"),
    ("isc", "isc", r"isc"),
    ("lgpl-2.1", "lesser", r"(gnu )?lesser general public license( version| v)? ?2 1"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2 lgplversion", r"(gnu )?lgpl ?(v|version )?2 1"),
    ("lgpl-3", "lesser", r"(gnu )?lesser general public license( version| v)? ?3( 0)?"),
    ("lgpl-3", "lgpl lgpl3 lgplv3 lgplversion", r"(gnu )?lgpl ?(v|version )?3( 0)?"),
    ("lppl-1.3c", "latex", r"latex project public license( version| v)? ?1 3c?"),
    ("mit", "mit expat", r"mit( x11)?|expat"),
    ("mit-0", "mit", r"mit (no attribution|0)"),
    ("mpl-1.1", "mozilla", r"mozilla public license( version| v)? ?1 1"),
    ("mpl-2", "mozilla", r"mozilla public license( version| v)? ?2( 0)?"),
    ("mpl-2", "mpl mpl2 mplv2 mplversion", r"mpl ?(v|version )?2( 0)?"),
    ("ms-pl", "microsoft ms", r"microsoft public license|ms pl"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa( open source)?"),
    ("odbl-1", "database odbl", r"open database license( version| v)? ?1( 0)?|odbl"),
    ("ofl-1.1", "font", r"(sil )?open font license( version| v)? ?1 1"),
    ("osl-3", "open", r"open software license( version| v)? ?3( 0)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2", "python psf", r"python software foundation license( version| v)? ?2|psf license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1", "upl upl1", r"upl( version| v)? ?1( 0)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib( libpng)?"),
]

#: Ways to state a license: a word that must be present, the wording around its name, and the confidence.
STATEMENTS = [
    ("spdx", r"spdx license identifier ({name})( only| or later)?", 0.99),
    ("under", r"(licensed|released|distributed|published|available|provided|redistributed) under (the )?"
              r"(terms of )?(the )?({name})( licen[sc]e)?", 0.95),
    ("license", r"(the )?({name}) license", 0.8),
    ("license", r"license (is )?(the )?({name})", 0.7),
]

#: Texts of licenses known by a sentence rather than a name.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 0.9),
    ("isc", "fee", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee", 0.9),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,120}? may be used to endorse or promote products", 0.9),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 0.95),
    ("public-domain", "domain", r"(dedicated|released) (in)?to the public domain", 0.7),
    ("proprietary", "reserved", r"all rights reserved", 0.5),
]

BLOCK = 256
OPEN, CLOSE = "\x01", "\x02"    # cannot occur between words


def _rules() -> list[dict]:
    """All rules in order of priority; phrases first. A rule needs one word of each list in ``needs``."""
    rules = [(label, [[word] for word in needs], phrase, 1.0, True) for label, needs, phrase in PHRASES]
    for needs, wording, confidence in STATEMENTS:
        rules += [(label, [gates.split(), [needs]], wording.replace("{name}", name), confidence, False)
                  for label, gates, name in NAMES]
    rules += [(label, [[word]], sentence, confidence, False) for label, word, sentence, confidence in SENTENCES]
    return [
        {"label": label, "needs": needs, "pattern": f" (?:{pattern})(?= )", "priority": i,
         "confidence": confidence, "phrase": phrase}
        for i, (label, needs, pattern, confidence, phrase) in enumerate(rules)]


_RULE_TYPE = ("array<struct<label:string,needs:array<array<string>>,pattern:string,priority:int,"
              "confidence:double,phrase:boolean>>")
_FOUND_TYPE = "array<struct<label:string,priority:int,confidence:double,phrase:boolean,start:int,end:int>>"


def _detections(text: Column, rule: Column) -> Column:
    """Every match of a rule as a word range (end excluded)."""
    marked = F.regexp_replace(text, rule["pattern"], F.lit(f"{OPEN}$0{CLOSE}"))

    def located(marks: Column) -> Column:
        """Ranges from the places of opening and closing marks, which take turns, among blanks and marks."""
        opening = F.filter(marks, lambda _, i: i % 2 == 0)
        return F.transform(opening, lambda at, i: F.struct(
            rule["label"].alias("label"), rule["priority"].alias("priority"), rule["confidence"].alias("confidence"),
            rule["phrase"].alias("phrase"), (at - 2 * i).alias("start"),
            (F.get(marks, 2 * i + 1) - 2 * i - 1).alias("end")))

    def ranges(marked: Column) -> Column:
        # Each word follows one blank, so without letters the text has one character for each word and mark.
        signs = F.split(F.regexp_replace(marked, f"[^ {OPEN}{CLOSE}]+", ""), "")
        marks = F.filter(F.transform(signs, lambda c, i: F.when(c.isin(OPEN, CLOSE), i)), lambda i: i.isNotNull())
        return F.when(F.contains(marked, F.lit(OPEN)), F.flatten(F.transform(F.array(marks), located))).otherwise(
            F.array().cast(_FOUND_TYPE))

    return F.flatten(F.transform(F.array(marked), ranges))    # marked once


def _standing(found: Column) -> Column:
    """The detections that no longer one covers, nor one of higher priority with the
    same range; phrases always stay. In order of start, longest first, a detection is
    covered exactly if an earlier one reaches its end. How far earlier ones reach is
    looked up by blocks, so that long lists take little time."""
    ordered = F.sort_array(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), d["priority"].alias("priority"), d.alias("found"))))

    def standing(ordered: Column, ends: Column, reach: Column) -> Column:
        earlier = lambda i: F.greatest(
            F.array_max(F.slice(reach, F.lit(1), F.floor(i / BLOCK).cast("int"))),
            F.array_max(F.slice(ends, i - i % BLOCK + 1, i % BLOCK)), F.lit(-1))
        return F.transform(F.filter(ordered, lambda o, i: o["found"]["phrase"] | (earlier(i) < -o["back"])), lambda o: o["found"])

    return let(ordered, lambda o: let(F.transform(o, lambda d: -d["back"]), lambda ends: let(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(ends) / BLOCK).cast("int")),
                    lambda b: F.array_max(F.slice(ends, b * BLOCK + 1, BLOCK))),
        lambda reach: standing(o, ends, reach))))


def license_detections(documents: DataFrame) -> DataFrame:
    """The input's rows with ``n_words`` and ``detections`` (label, priority,
    confidence, phrase, start, end) after suppression."""
    rules = _rules()
    literal = F.from_json(F.lit(json.dumps(rules)), _RULE_TYPE)
    gates = F.array(*[F.lit(w) for w in sorted({w for r in rules for ws in r["needs"] for w in ws})])
    words = documents.withColumn("_words", plain_words(F.col("text")))
    present = words.withColumn("_present", F.array_intersect("_words", gates))
    tried = present.withColumn("_rules", F.when(F.size("_present") > 0, F.filter(
        literal, lambda r: F.forall(r["needs"], lambda any_of: F.arrays_overlap(any_of, F.col("_present"))))))
    joined = tried.withColumn("_text", F.when(
        F.size("_rules") > 0, F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))))
    found = joined.withColumn("_found", F.when(F.col("_text").isNotNull(), F.flatten(
        F.transform("_rules", lambda r: _detections(F.col("_text"), r)))).otherwise(F.array().cast(_FOUND_TYPE)))
    return found.select(
        *[F.col(c) for c in documents.columns], F.size("_words").cast("bigint").alias("n_words"),
        _standing(F.col("_found")).alias("detections"))


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: how often and where the plain phrases stand, their labels,
    all labels found, and the highest confidence (0 without a detection)."""
    found = license_detections(documents.select("doc_id", "text"))
    phrases = found.withColumn("p", F.filter("detections", lambda d: d["phrase"]))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda d: d["label"]))), ",")
    starts = F.transform("p", lambda d: d["start"].cast("bigint"))
    return phrases.select(
        "doc_id", "n_words", F.size("p").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("p").alias("base_labels"), labels("detections").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
