"""License mentions, found by ordered signature rules.

All licenses share a few forms of signature, and some are known by a sentence of their text.  One expression for each form, with
the names of all licenses in it, decides whether the form's signatures run on a
text, so none that could match is left out.  Signatures have priorities: a
declared identifier beats a grant sentence, which beats a bare name.  A detection
that lies within one of higher priority is suppressed, so that "Lesser General
Public License" does not also count as the General Public License that its words
contain.

All of it is one pass of column expressions over each row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.common import whole_text
from emberlake.llm.running import running
from emberlake.llm.spans import match_spans
from emberlake.tables import read_table

# Label, identifier, name and address of each license.
# Identifiers, names and addresses are regular expressions over lower-case text.
LICENSES = (
    ("mit", r"mit(?:-0)?", r"(?:mit|expat|x11)(?: license)?", r"opensource\.org/licenses/mit"),
    ("apache", r"apache-[12]\.[01]", r"apache(?: software)? license", r"apache\.org/licenses"),
    ("gpl", r"gpl-[123]\.0\S*", r"(?:gnu )?general public licen[cs]e", r"gnu\.org/licenses/gpl"),
    ("lgpl", r"lgpl-[23]\.[01]\S*", r"(?:gnu )?lesser general public licen[cs]e", r"gnu\.org/licenses/lgpl"),
    ("agpl", r"agpl-[13]\.0\S*", r"(?:gnu )?affero general public licen[cs]e", r"gnu\.org/licenses/agpl"),
    ("gfdl", r"gfdl-1\.[123]\S*", r"(?:gnu )?free documentation licen[cs]e", r"gnu\.org/licenses/fdl"),
    ("bsd", r"(?:0bsd|bsd-[1-4]-clause\S*)", r"(?:[0-4][- ]clause )?bsd(?: [0-4][- ]clause)?(?: license)?", r"opensource\.org/licenses/bsd"),
    ("isc", r"isc", r"isc license", r"opensource\.org/licenses/isc"),
    ("mpl", r"mpl-[12]\.[01]\S*", r"mozilla public license", r"mozilla\.org/\S*mpl"),
    ("epl", r"epl-[12]\.0", r"eclipse public license", r"eclipse\.org/legal/epl"),
    ("edl", r"edl-1\.0", r"eclipse distribution license", r"eclipse\.org/org/documents/edl"),
    ("eupl", r"eupl-1\.[0-2]", r"european union public licen[cs]e", r"joinup\.ec\.europa\.eu/\S*eupl"),
    ("cddl", r"cddl-1\.[01]", r"common development and distribution license", r"opensource\.org/licenses/cddl"),
    ("cpl", r"cpl-1\.0", r"common public license", r"opensource\.org/licenses/cpl"),
    ("artistic", r"artistic-[12]\.0\S*", r"artistic license", r"opensource\.org/licenses/artistic"),
    ("boost", r"bsl-1\.0", r"boost software license", r"boost\.org/license"),
    ("zlib", r"zlib", r"zlib(?:/libpng)? license", r"opensource\.org/licenses/zlib"),
    ("unlicense", r"unlicense", r"the unlicense", r"unlicense\.org"),
    ("wtfpl", r"wtfpl", r"do what the \S+ you want to public license", r"wtfpl\.net"),
    ("python", r"(?:psf|python)-2\.0\S*", r"python software foundation license", r"python\.org/\S*license"),
    ("php", r"php-3\.0?1?", r"php license", r"php\.net/license"),
    ("ruby", r"ruby", r"ruby license", r"ruby-lang\.org/\S*license"),
    ("postgresql", r"postgresql", r"postgresql license", r"postgresql\.org/about/licen[cs]e"),
    ("openssl", r"openssl", r"openssl license", r"openssl\.org/source/license"),
    ("ofl", r"ofl-1\.[01]\S*", r"(?:sil )?open font license", r"scripts\.sil\.org/ofl"),
    ("ms-pl", r"ms-pl", r"microsoft public license", r"opensource\.org/licenses/ms-pl"),
    ("ms-rl", r"ms-rl", r"microsoft reciprocal license", r"opensource\.org/licenses/ms-rl"),
    ("odbl", r"odbl-1\.0", r"open database license", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", r"odc-by-1\.0", r"open data commons attribution license", r"opendatacommons\.org/licenses/by"),
    ("pddl", r"pddl-1\.0", r"public domain dedication and license", r"opendatacommons\.org/licenses/pddl"),
    ("cc0", r"cc0-1\.0", r"cc0(?: 1\.0)?(?: universal)?", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by", r"cc-by-[1-4]\.[05]", r"cc by [1-4]\.[05]", r"creativecommons\.org/licenses/by/"),
    ("cc-by-sa", r"cc-by-sa-[1-4]\.[05]", r"cc by-sa(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-sa/"),
    ("cc-by-nd", r"cc-by-nd-[1-4]\.[05]", r"cc by-nd(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-nc", r"cc-by-nc-[1-4]\.[05]", r"cc by-nc(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-sa", r"cc-by-nc-sa-[1-4]\.[05]", r"cc by-nc-sa(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nc-nd", r"cc-by-nc-nd-[1-4]\.[05]", r"cc by-nc-nd(?: [1-4]\.[05])?", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("elastic", r"elastic-2\.0", r"elastic license", r"elastic\.co/licensing"),
    ("sspl", r"sspl-1\.0", r"server side public license", r"mongodb\.com/licensing/server-side"),
    ("busl", r"busl-1\.1", r"business source license", r"mariadb\.com/bsl"),
    ("proprietary", r"licenseref-proprietary", r"all rights reserved", r"$^"),
)
# Signatures of one license, best first: a part that every match holds and that is quick to
# look for, and where the license's identifier, name or address must stand.
SIGNATURES = (
    (1.0, r"spdx-license-identifier:", r"spdx-license-identifier:\s*(?:{identifier})(?![\w.-])"),
    (0.95, r"under\s", r"\b(?:licen[cs]ed|released|distributed|available|published|provided)\s+under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:{name})\b"),
    (0.9, r"://", r"https?://(?:www\.)?(?:{address})"),
    (0.8, r"\sv(?:ersion|\.)?\s*[0-9]", r"\b(?:{name}),?\s+(?:version|v\.?)\s*[0-9](?:\.[0-9])?"),
    (0.7, r"subject\s+to\s", r"\bsubject\s+to\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:{name})\b"),
    (0.5, r"licen[cs]e|reserved|cc0|\.[05]", r"\b(?:{name})(?<=licen[cs]e|reserved|cc0|\.[05])\b"),  # a bare "x11" is a window system
)
# Sentences that only the text of a license holds, so that a text without its name is known too,
# each with a word of it that is quick to look for.
TEXT_CONFIDENCE = 0.92
TEXTS = (
    ("mit", "hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("boost", "hereby", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "hereby", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("apache", "irrevocable", r"perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
)
# Between the words of such a sentence: white space, and the marks of comment lines in source code.
_TEXT_GAP = r"[\s*#/;]+"

# Words are runs of letters, digits and all characters beyond ASCII.
_WORD_CHAR = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Plain phrases, by first word; their labels hold whatever the signatures say.
PHRASES = {"mit": ("mit", "license"), "apache": ("apache", "license"), "gpl": ("general", "public", "license")}


def _phrase(*phrases: tuple[str, ...]) -> str:
    """Any of the phrases, as whole words in a row."""
    return f"(?i)(?<!{_WORD_CHAR})(?:{'|'.join(_GAP.join(words) for words in phrases)})(?!{_WORD_CHAR})"


def _pattern(form: str, identifier: str, name: str, address: str) -> str:
    return form.format(identifier=identifier, name=name.replace(" ", r"\s+"), address=address)


def signature_rules() -> list[tuple[float, str, str]]:
    """All rules, best first: confidence, label and regular expression."""
    texts = [(TEXT_CONFIDENCE, label, sentence.replace(" ", _TEXT_GAP)) for label, _, sentence in TEXTS]
    named = [(confidence, label, _pattern(form, *spellings)) for confidence, _, form in SIGNATURES for label, *spellings in LICENSES]
    return sorted(texts + named, key=lambda rule: -rule[0])


def form_gates() -> dict[float, tuple[str, str]]:
    """For the confidence of each form, two expressions that match every text that one of its rules does; the first is quick."""
    spellings = ["|".join(column) for column in list(zip(*LICENSES))[1:]]
    gates = {confidence: (part, _pattern(form, *spellings)) for confidence, part, form in SIGNATURES}
    words, sentences = "|".join(word for _, word, _ in TEXTS), "|".join(sentence.replace(" ", _TEXT_GAP) for *_, sentence in TEXTS)
    return gates | {TEXT_CONFIDENCE: (words, sentences)}


def _running_rules(lower: Column) -> Column:
    """``confidence, label, pattern`` of the rules that match a lower-case text."""

    def of_form(confidence: float, part: str, gate: str) -> Column:
        _, labels, patterns = zip(*[r for r in signature_rules() if r[0] == confidence])
        table = F.arrays_zip(F.lit(list(labels)).alias("label"), F.lit(list(patterns)).alias("pattern"))
        rules = F.transform(table, lambda r: F.struct(F.lit(confidence).alias("confidence"), r["label"].alias("label"), r["pattern"].alias("pattern")))
        none = F.expr("cast(array() as array<struct<confidence:double,label:string,pattern:string>>)")
        return F.when(lower.rlike(part) & lower.rlike(gate), F.filter(rules, lambda r: F.rlike(lower, r["pattern"]))).otherwise(none)

    return F.concat(*[of_form(confidence, *gates) for confidence, gates in form_gates().items()])


def _matches(lower: Column) -> Column:
    """Every match of a rule in a lower-case text: ``confidence, label, start, end``."""
    return F.flatten(
        F.transform(
            _running_rules(lower),
            lambda r: F.transform(
                match_spans(lower, r["pattern"]),
                lambda s: F.struct(r["confidence"].alias("confidence"), r["label"].alias("label"), s["start"].alias("start"), s["end"].alias("end")),
            ),
        )
    )


def _detections(found: Column) -> Column:
    """The matches left after suppression, by their place.

    A match falls to one of the same or a higher confidence that holds it and is longer, or that has its place and a higher confidence.
    One sweep finds them.  All that could outdo a match come before it, so it falls if
    the furthest end among those of enough confidence reaches its own.
    """
    levels = sorted(form_gates(), reverse=True)
    in_order = F.array_sort(F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), (-m["end"]).alias("back"), (-m["confidence"]).alias("doubt"), m["label"].alias("label"))))
    # ``reach``: for each level of confidence, the furthest end of the matches that have at least that
    first = F.expr(
        f"named_struct('reach', array_repeat(-1, {len(levels)}), 'keep', false, 'confidence', 0D, 'label', '', 'start', -1, 'end', -1)"
    )

    def step(before: Column, m: Column) -> Column:
        end, confidence = -m["back"], -m["doubt"]
        level = F.array_position(F.lit(levels), confidence).cast("int")
        twin = (before["start"] == m["start"]) & (before["end"] == end) & (before["confidence"] == confidence)
        return F.struct(
            F.transform(before["reach"], lambda r, i: F.when(i + 1 >= level, F.greatest(r, end)).otherwise(r)).alias("reach"),
            F.when(twin, before["keep"]).otherwise(F.element_at(before["reach"], level) < end).alias("keep"),
            confidence.alias("confidence"), m["label"].alias("label"), m["start"].alias("start"), end.alias("end"),
        )

    kept = F.filter(running(in_order, first, step), lambda m: m["keep"])
    return F.transform(kept, lambda m: F.struct(*[m[name].alias(name) for name in ("confidence", "label", "start", "end")]))


def license_mentions(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, phrases, phrase_labels, detections`` per document.

    ``phrases`` holds the word numbers (from 0) where a plain phrase starts: the
    first and the last, with their count.  Null and empty texts have no words
    and no detections; other columns are ignored.
    """
    text = whole_text()
    words = F.regexp_count(text, F.lit(f"{_WORD_CHAR}+")).cast("long")
    found = documents.select(
        "doc_id", text.alias("text"), words.alias("n_words"), match_spans(text, F.lit(_phrase(*PHRASES.values()))).alias("spans"),
        F.lower(text).alias("lower"),  # once for all rules
    ).withColumn("found", _matches(F.col("lower")))

    def word_at(span: Column) -> Column:
        return F.regexp_count(F.substring("text", F.lit(1), span["start"]), F.lit(f"{_WORD_CHAR}+")).cast("long")

    some = F.size("spans") > 0
    labels = [F.when(F.col("text").rlike(_phrase(words)), F.lit(name)) for name, words in PHRASES.items()]
    return found.select(
        "doc_id",
        "n_words",
        F.struct(
            F.size("spans").cast("long").alias("n"),
            F.when(some, word_at(F.element_at("spans", 1))).alias("first"),
            F.when(some, word_at(F.element_at("spans", -1))).alias("last"),
        ).alias("phrases"),
        F.when(some, F.array_compact(F.array(*labels))).otherwise(F.expr("cast(array() as array<string>)")).alias("phrase_labels"),
        F.when(F.size("found") > 0, _detections(F.col("found"))).otherwise(F.col("found")).alias("detections"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, from plain phrases and from the signatures."""
    found = license_mentions(read_table(spark, data_dir, "documents"))
    every = F.concat("phrase_labels", F.transform("detections", lambda d: d["label"]))
    sure = F.transform("detections", lambda d: d["confidence"])
    return found.select(
        "doc_id",
        "n_words",
        F.col("phrases.n").alias("n_base"),
        F.col("phrases.first").alias("first_word"),
        F.col("phrases.last").alias("last_word"),
        F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.coalesce(F.array_max(sure), F.when(F.col("phrases.n") > 0, F.lit(0.5)), F.lit(0.0)).alias("score"),
    )
