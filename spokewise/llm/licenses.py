"""Licence texts, notices and references in texts, by ordered signature rules.

Sentences of the licences' own texts and notices, and their addresses, have a rule each. Besides, each
licence has a hand-written pattern for its name; each form of reference (a tag, a
grant, a title, a place in a list) wraps it, which gives some 600 rules more. A rule
runs only on texts that hold a keyword of its form and one of its licence. Where
detections overlap, a stronger form wins over one that lies inside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.texts import WORD_BYTES, Spans, Texts, per_text, read_table

#: Phrases that count wherever their words stand side by side, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: What stands before a version (`{v}` in names), and no version at all (`{any}`).
VERSION = r"(?: licen[cs]e)?(?:,?[- ])?(?:\(?(?:version |v\.? ?))?"
UNVERSIONED = rf"(?!{VERSION}\d)"
#: White space, and the comment marks that begin a line of a notice in source code.
GAP = r"(?:\s[\s*#/;>|%]*)"

#: Label, words of which a text must hold one, and pattern of the name in lower-case text. A space stands for any gap.
LICENSES = [
    ("mit", "mit expat", r"(?:the )?mit|expat"),
    ("mit-0", "mit", r"mit[- ]0|mit no attribution"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?{v}1\.1"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?{v}2(?:\.0)?"),
    ("bsd-2-clause", "bsd freebsd", r"(?:bsd[- ]2[- ]clause|2[- ]clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd[- ]3[- ]clause|3[- ]clause bsd|(?:new|modified|revised) bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd[- ]4[- ]clause|4[- ]clause bsd|original bsd)"),
    ("0bsd", "0bsd bsd", r"0bsd|zero[- ]clause bsd"),
    ("isc", "isc internet", r"isc|internet systems consortium"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl what", r"wtfpl|do what the f\S+ you want to"),
    ("apache", "apache", r"apache(?: software)?{any}"),
    ("bsd", "bsd", r"bsd(?![- ]\d)"),
    ("gpl", "gpl general", r"(?:gnu )?(?:gpl|general public){any}"),
    ("lgpl", "lgpl lesser library", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public){any}"),
    ("agpl", "agpl affero", r"(?:gnu )?(?:agpl|affero general public){any}"),
    ("gfdl", "gfdl documentation", r"gfdl{any}|(?:gnu )?free documentation{any}"),
    ("mpl", "mpl mozilla", r"(?:mpl|mozilla public){any}"),
    ("epl", "epl eclipse", r"(?:epl|eclipse public){any}"),
    ("cddl", "cddl common", r"(?:cddl|common development and distribution){any}"),
    ("eupl", "eupl european", r"(?:eupl|european union public){any}"),
    ("artistic", "artistic", r"artistic{any}"),
    ("gpl-1.0", "gpl general", r"(?:gnu )?(?:gpl|general public licen[cs]e){v}1(?:\.0)?"),
    ("gpl-2.0", "gpl general", r"(?:gnu )?(?:gpl|general public licen[cs]e){v}2(?:\.0)?"),
    ("gpl-3.0", "gpl general", r"(?:gnu )?(?:gpl|general public licen[cs]e){v}3(?:\.0)?"),
    ("lgpl-2.0", "lgpl library", r"(?:gnu )?(?:lgpl|library general public licen[cs]e){v}2(?:\.0)?(?!\.1)"),
    ("lgpl-2.1", "lgpl lesser", r"(?:gnu )?(?:lgpl|lesser general public licen[cs]e){v}2\.1"),
    ("lgpl-3.0", "lgpl lesser", r"(?:gnu )?(?:lgpl|lesser general public licen[cs]e){v}3(?:\.0)?"),
    ("agpl-3.0", "agpl affero", r"(?:gnu )?(?:agpl|affero general public licen[cs]e){v}3(?:\.0)?"),
    ("gfdl-1.1", "gfdl gnu", r"(?:gfdl|gnu free documentation licen[cs]e){v}1\.1"),
    ("gfdl-1.2", "gfdl gnu", r"(?:gfdl|gnu free documentation licen[cs]e){v}1\.2"),
    ("gfdl-1.3", "gfdl gnu", r"(?:gfdl|gnu free documentation licen[cs]e){v}1\.3"),
    ("mpl-1.1", "mpl mozilla", r"(?:mpl|mozilla public licen[cs]e){v}1\.1"),
    ("mpl-2.0", "mpl mozilla", r"(?:mpl|mozilla public licen[cs]e){v}2(?:\.0)?"),
    ("epl-1.0", "epl eclipse", r"(?:epl|eclipse public licen[cs]e){v}1(?:\.0)?"),
    ("epl-2.0", "epl eclipse", r"(?:epl|eclipse public licen[cs]e){v}2(?:\.0)?"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cddl-1.0", "cddl common", r"(?:cddl|common development and distribution licen[cs]e){v}1(?:\.0)?"),
    ("cpl-1.0", "common", r"common public licen[cs]e"),
    ("eupl-1.1", "eupl european", r"(?:eupl|european union public licen[cs]e){v}1\.1"),
    ("eupl-1.2", "eupl european", r"(?:eupl|european union public licen[cs]e){v}1\.2"),
    ("artistic-1.0", "artistic", r"artistic(?: license)?{v}1(?:\.0)?"),
    ("artistic-2.0", "artistic", r"artistic(?: license)?{v}2(?:\.0)?"),
    ("bsl-1.0", "boost bsl", r"boost software|bsl[- ]1\.0"),
    ("busl-1.1", "business busl", r"business source|busl[- ]1\.1"),
    ("sspl-1.0", "server sspl", r"server side public|sspl[- ]1(?:\.0)?"),
    ("psf-2.0", "python psf", r"python software foundation|psf[- ]2\.0"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "font ofl", r"(?:sil )?open font|ofl[- ]1\.1"),
    ("odbl-1.0", "database odbl", r"open (?:data commons open )?database|odbl[- ]1\.0"),
    ("odc-by", "commons odc", r"open data commons attribution|odc[- ]by"),
    ("pddl-1.0", "dedication pddl", r"public domain dedication and license|pddl[- ]1\.0"),
    ("cc0", "cc0 creative", r"cc0(?:[- ]1\.0)?|creative commons zero"),
    ("cc-by", "cc creative", r"cc[- ]by(?![- ](?:sa|nc|nd))|creative commons attribution(?![- ](?:share|non|no))"),
    ("cc-by-sa", "cc creative", r"cc[- ]by[- ]sa|creative commons attribution[- ]share[- ]?alike"),
    ("cc-by-nd", "cc creative", r"cc[- ]by[- ]nd|creative commons attribution[- ]no[- ]?deriv(?:ative)?s"),
    ("cc-by-nc", "cc creative", r"cc[- ]by[- ]nc(?![- ](?:sa|nd))|creative commons attribution[- ]non[- ]?commercial(?![- ](?:share|no))"),
    ("cc-by-nc-sa", "cc creative", r"cc[- ]by[- ]nc[- ]sa|creative commons attribution[- ]non[- ]?commercial[- ]share[- ]?alike"),
    ("cc-by-nc-nd", "cc creative", r"cc[- ]by[- ]nc[- ]nd|creative commons attribution[- ]non[- ]?commercial[- ]no[- ]?deriv(?:ative)?s"),
    ("public-domain", "domain", r"public domain"),
]

#: Names that also mean something else, so that "under" before them is not enough.
AMBIGUOUS = {"mit", "isc", "zlib", "apache", "apache-1.1", "apache-2", "artistic", "postgresql", "openssl", "bsl-1.0", "busl-1.1", "sspl-1.0", "psf-2.0", "cpl-1.0", "ofl-1.1", "odbl-1.0", "public-domain"}

#: Forms of reference, strongest first: words of which a text must hold one, pattern around the name, confidence.
FORMS = [
    ("spdx", r"spdx-license-identifier:\s*(?:{name})(?:-only|-or-later)?\b", 1.0),
    ("under", r"\b(?:licensed|released|distributed|published|available|provided) under (?:the |an? )?(?:terms of (?:the |an? )?)?(?:{name})(?:,? (?:version |v)?\d(?:\.\d)?)?(?: licen[cs]e)?\b", 0.95),
    ("under", r"\bunder (?:the )?(?:{name}) licen[cs]e\b", 0.9),
    ("license licence", r"\b(?:{name}) licen[cs]e\b", 0.8),
    ("license licence", r"\blicen[cs]e\s*[:=]\s*[\"']?(?:{name})\b", 0.8),
    ("license licence", r"\b(?:{name})\b(?<=licen[cs]e\W{1,5}(?:version\W{1,3}|v\.?\s?)?\d(?:\.\d)?)", 0.8),
    ("opensource spdx gnu", r"\b(?:opensource|spdx|gnu)\.org/licen[cs]es?/(?:old-licenses/)?(?:{name})\b", 0.9),
    ("only later", r"\b(?:{name})-(?:only|or-later)\b", 0.9),
    # A further licence of a list: the name must end the list or be followed by the next one.
    ("spdx under", r"\b(?:{name})(?=\W*(?:licen[cs]es?\b|and\b|or\b|[,.;)\n]|$))"
                   r"(?<=(?:license-identifier:|\blicen[cs]ed\s+under)(?:[^.;\n]|\.(?=\d)){1,120}(?:\band|\bor|,|/)\W{1,3}(?:the\s+)?(?:{name}))", 0.8),
]
#: The form for names that mean nothing else.
UNDER = ("under", r"\bunder (?:the |an? )?(?:terms of (?:the |an? )?)?(?:{name})\b", 0.8)

#: The form for Creative Commons names, which a version makes plain.
CREATIVE = ("cc creative", r"\b(?:{name})[- ]\d\.\d\b", 0.8)

#: Label, words that a text must hold both, and pattern of the address of a licence's text.
ADDRESSES = [
    ("apache-2", "apache licenses", r"apache\.org/licenses/license-2\.0"),
    ("apache-1.1", "apache licenses", r"apache\.org/licenses/license-1\.1"),
    ("mpl-2.0", "mozilla mpl", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("mpl-1.1", "mozilla mpl", r"mozilla\.org/(?:en-us/)?mpl/1\.1"),
    ("gfdl", "gnu fdl", r"gnu\.org/(?:copyleft|licenses)/fdl"),
    ("epl-1.0", "eclipse legal", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", "eclipse legal", r"eclipse\.org/legal/epl-(?:2\.0|v20)"),
    ("bsl-1.0", "boost license", r"boost\.org/license_1_0"),
    ("unlicense", "unlicense org", r"unlicense\.org"),
    ("cc0", "creativecommons zero", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by", "creativecommons by", r"creativecommons\.org/licenses/by/"),
    ("cc-by-sa", "creativecommons by", r"creativecommons\.org/licenses/by-sa/"),
    ("cc-by-nd", "creativecommons by", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-nc", "creativecommons by", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-sa", "creativecommons by", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nc-nd", "creativecommons by", r"creativecommons\.org/licenses/by-nc-nd/"),
]

#: Label, sentence of the licence's text or notice, and pattern of what must follow. Only the words of a sentence count.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge", r"(?!\W+to\W+any\W+person\W+(?:or\W+organi[sz]ation|obtaining\W+a\W+copy\W+of\W+the\W+font))(?!(?s:.{0,700}?)furnished\W+to\W+do\W+so\W+the\W+software\W+is\W+provided)"),
    ("mit-0", "persons to whom the software is furnished to do so the software is provided as is", ""),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or", r"\W+organi[sz]ation"),
    ("ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software", ""),
    ("bsd", "redistribution and use in source and binary forms", ""),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission", ""),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following", ""),
    ("isc", "permission to use copy modify and", r"(?:\W+or)?\W+distribute\W+this\W+software\W+for\W+any\W+purpose\W+with\W+or\W+without\W+fee\W+is\W+hereby\W+granted(?!\W+the\W+software)"),
    ("0bsd", "distribute this software for any purpose with or without fee is hereby granted the software", ""),
    ("postgresql", "distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", ""),
    ("zlib", "altered source versions must be plainly marked as such", ""),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
    ("wtfpl", "copies of this license document and changing it is allowed as long as the name is changed", ""),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", ""),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation", r"\W+(?:either\W+)?version\W+2\b"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation", r"\W+(?:either\W+)?version\W+3\b"),
    ("lgpl-2.1", "under the terms of the gnu lesser general public license as published by the free software foundation", r"\W+(?:either\W+)?version\W+2\.1\b"),
    ("lgpl-3.0", "under the terms of the gnu lesser general public license as published by the free software foundation", r"\W+(?:either\W+)?version\W+3\b"),
    ("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation", r"\W+(?:either\W+)?version\W+3\b"),
    ("gpl-2.0", "the gnu general public license is intended to guarantee your freedom to share and change free software", ""),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works", ""),
    ("agpl-3.0", "the gnu affero general public license is a free copyleft license for software and other kinds of works", ""),
    ("lgpl-2.1", "this is the first released version of the lesser gpl", ""),
    ("lgpl-3.0", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3", ""),
    ("gfdl", "the purpose of this license is to make a manual textbook or other functional and useful document free", ""),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", ""),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ""),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license", ""),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license", ""),
    ("artistic-1.0", "the intent of this document is to state the conditions under which a package may be copied", ""),
    ("artistic-2.0", "this license establishes the terms under which a given free software package may be copied", ""),
    ("openssl", "this product includes software developed by the openssl project", ""),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain", ""),
]


@dataclass(frozen=True)
class Rule:
    label: str
    rank: int
    keywords: tuple[frozenset[str], frozenset[str]]
    pattern: regex.Pattern
    confidence: float

    def may_match(self, present: set[str]) -> bool:
        """Whether a text with these keywords can hold a match: one of the form and one of the licence."""
        return not any(words.isdisjoint(present) for words in self.keywords)


@dataclass(frozen=True)
class Detection:
    """A licence reference: code points `start` to `end`."""

    start: int
    end: int
    label: str
    confidence: float


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules, strongest form first; compiled once in each Python process."""
    rules = []
    for label, sentence, rest in SENTENCES:
        words = sentence.split()
        rarest = sorted(words, key=len)[-2:]
        rules.append(Rule(label, 0, (frozenset(rarest[:1]), frozenset(rarest[1:])), regex.compile(rf"\b{r'\W+'.join(words)}\b{rest}"), 1.0))
    for label, words, address in ADDRESSES:
        first, second = words.split()
        rules.append(Rule(label, 0, (frozenset([first]), frozenset([second])), regex.compile(rf"\b{address}"), 0.9))
    for rank, (keywords, form, confidence) in enumerate([*FORMS, UNDER, CREATIVE], 1):
        for label, words, name in LICENSES:
            if (form != UNDER[1] or label not in AMBIGUOUS) and (form != CREATIVE[1] or label.startswith("cc")):
                pattern = form.replace("{name}", name).replace("{v}", VERSION).replace("{any}", UNVERSIONED)
                pattern = pattern.replace("[- ]", f"(?:-|{GAP})").replace(" ", GAP)
                rules.append(Rule(label, rank, (frozenset(keywords.split()), with_versions(words.split(), label)), regex.compile(pattern), confidence))
    return tuple(rules)


def with_versions(words: list[str], label: str) -> frozenset[str]:
    """Keywords of a licence, also with the version of its label joined to them, as in gplv3."""
    version = label.rpartition("-")[2][:1]
    return frozenset(words + [f"{word}{v}{version}" for word in words for v in ("", "v") if version.isdigit()])


def hashes_of(words: list[str]) -> np.ndarray:
    return Texts.of(pa.array(words)).spans(np.ones(256, bool)).hashes


def detect(text: str, rules: Sequence[Rule], present: set[str]) -> list[Detection]:
    """References in a lower-case text; one that lies within a stronger one, or a longer one as strong, is dropped."""
    found = sorted((rule.rank, m.start() - m.end(), m.start(), rule.label, rule.confidence)
                   for rule in rules if rule.may_match(present) for m in rule.pattern.finditer(text))
    kept: list[Detection] = []
    for _, minus_length, start, label, confidence in found:
        if not any(k.start <= start and start - minus_length <= k.end for k in kept):
            kept.append(Detection(start, start - minus_length, label, confidence))
    return kept


def phrase_places(words: Spans, phrase: str) -> np.ndarray:
    """Indexes of the words at which a phrase begins, none across two texts."""
    parts = hashes_of(phrase.split())
    at = np.flatnonzero(words.hashes == parts[0])
    at = at[at + len(parts) <= len(words)]
    for i, part in enumerate(parts[1:], 1):
        at = at[(words.hashes[at + i] == part) & (words.rows[at + i] == words.rows[at])]
    return at


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each row of `docs`: `n_words`, places of the fixed phrases, labels and a score.

    `n_base`, `first_word`, `last_word` and `base_labels` tell of the phrases
    alone; `labels` adds what the signature rules find, and `score` is the
    confidence of the surest reference (0 without one). Null text counts as empty.
    """
    def measure(texts: Texts) -> dict[str, object]:
        rules = signature_rules()
        words = texts.lower.spans(WORD_BYTES)
        labels: list[set[str]] = [set() for _ in range(len(texts))]
        places = []
        for phrase, label in PHRASES.items():
            at = phrase_places(words, phrase)
            places.append(at)
            for row in np.unique(words.rows[at]):
                labels[row].add(label)
        at = np.sort(np.concatenate(places))
        rows = words.rows[at]
        n = np.bincount(rows, minlength=len(texts))
        index = at - words.first[rows]
        first, last = np.full(len(texts), np.iinfo(np.int64).max), np.full(len(texts), -1)
        np.minimum.at(first, rows, index)
        np.maximum.at(last, rows, index)
        base = [",".join(sorted(x)) for x in labels]
        score = np.where(n > 0, 0.9, 0.0)

        keywords = sorted({k for rule in rules for words in rule.keywords for k in words})
        coded = hashes_of(keywords)
        order = np.argsort(coded)
        spot = np.minimum(np.searchsorted(coded[order], words.hashes), len(coded) - 1)
        hits = np.flatnonzero(coded[order][spot] == words.hashes)
        present: dict[int, set[str]] = {}
        for row, k in set(zip(words.rows[hits].tolist(), order[spot[hits]].tolist())):
            present.setdefault(row, set()).add(keywords[k])
        for row, held in present.items():
            if any(rule.may_match(held) for rule in rules):
                for d in detect(texts.lower.text(row), rules, held):
                    labels[row].add(d.label)
                    score[row] = max(score[row], d.confidence)
        return {
            "n_words": words.per_text.astype(np.int64), "n_base": n.astype(np.int64),
            "first_word": pa.array(first, pa.int64(), mask=n == 0), "last_word": pa.array(last, pa.int64(), mask=n == 0),
            "base_labels": base, "labels": [",".join(sorted(x)) for x in labels], "score": score,
        }

    return per_text(docs, measure, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence references of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
