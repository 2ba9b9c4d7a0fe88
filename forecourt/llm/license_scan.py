"""License notices in texts, also misspelled ones.

Two searches run over a text's words (A-Z lower-cased, joined by single
spaces).  Short phrases that name a license are found exactly.  Longer
notices may differ by some edits: a notice with ``k`` allowed edits is cut
into ``k + 1`` pieces, of which any match must contain one unchanged, so
one automaton over all pieces finds every candidate place, and only there
the ``regex`` library looks for the best match within the bound.  What tells
a license from its neighbours stands in braces and must be there unchanged.
Some licenses open with the same sentence: a notice that lies within a longer
one that was found is not reported, so what follows the sentence decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from forecourt.llm.plain_words import split_words

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOTICES = {
    "released under the {mit} license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the {apache} license version {2} 0": "apache-2",
    "licensed under cc by {nc} 4 0": "cc-by-nc",
    "creative commons attribution {non}commercial": "cc-by-nc",
    "licensed under the {gnu} general public license version {3}": "gpl-3",
    "redistribution and use in source and binary forms": "bsd",
    "this source code form is subject to the terms of the {mozilla} public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy of the {font software}": "ofl",
    "licensed under the {sil open font} license": "ofl",
    "permission to use copy modify and {or} distribute this software for any purpose": "isc",
    "this is free and {unencumbered} software released into the public domain": "unlicense",
    "this program and the accompanying materials are made available under the terms of the {eclipse} public license": "epl",
    "licensed under the {gnu} general public license version {2}": "gpl-2",
    "licensed under the {gnu lesser} general public license": "lgpl",
    "licensed under the {gnu affero} general public license": "agpl",
    "{gnu general} public license as published by the free software foundation either version {2}": "gpl-2",
    "{gnu general} public license as published by the free software foundation either version {3}": "gpl-3",
    "{gnu lesser general} public license as published by the free software foundation": "lgpl",
    "{gnu affero general} public license as published by the free software foundation": "agpl",
    "{gnu gpl v2}": "gpl-2",
    "{gnu gpl v3}": "gpl-3",
    "{cc by 4 0}": "cc-by",
    "{cc by sa}": "cc-by-sa",
    "{cc by nd}": "cc-by-nd",
    "{cc0 1 0}": "cc0",
    "creative commons attribution {4 0}": "cc-by",
    "creative commons attribution {sharealike}": "cc-by-sa",
    "creative commons attribution {noderivatives}": "cc-by-nd",
    # Machine-readable identifiers at the top of source files.
    "spdx license identifier {mit}": "mit",
    "spdx license identifier {apache 2}": "apache-2",
    "spdx license identifier {gpl 2}": "gpl-2",
    "spdx license identifier {gpl 3}": "gpl-3",
    "spdx license identifier {lgpl}": "lgpl",
    "spdx license identifier {agpl}": "agpl",
    "spdx license identifier {bsd}": "bsd",
    "spdx license identifier {mpl 2}": "mpl",
    "spdx license identifier {epl}": "epl",
    "spdx license identifier {isc}": "isc",
    "spdx license identifier {ofl}": "ofl",
    "spdx license identifier {unlicense}": "unlicense",
    "spdx license identifier {cc by nc}": "cc-by-nc",
}
# One edit (letter changed, added or left out) is allowed for so many letters.
LETTERS_PER_EDIT = 12
SPAN = "label string, exact boolean, first_word long, last_word long, edits int, score double"


@dataclass
class Span:
    label: str
    exact: bool
    first_word: int
    last_word: int
    edits: int
    score: float


def without_inner(spans: list[Span]) -> list[Span]:
    """``spans`` in order, without those that lie within a longer one."""
    kept, widest = [], (-1, -1)
    for span in sorted(spans, key=lambda s: (s.first_word, -s.last_word)):
        place = (span.first_word, span.last_word)
        if span.last_word > widest[1]:
            widest = place
        if place == widest:
            kept.append(span)
    return kept


def notice_pattern(notice: str, edits: int) -> regex.Pattern:
    """Finds a notice with up to ``edits`` edits in each part outside braces.

    A part in braces that starts or ends a word does so in the text too.
    """
    parts = regex.split("[{}]", notice)
    pattern = "(?b)"
    for i, part in enumerate(parts):
        text = regex.escape(part, literal_spaces=True)
        if i % 2:
            starts, ends = parts[i - 1][-1:] in ("", " "), parts[i + 1][:1] in ("", " ")
            pattern += ("(?<= )" if starts else "") + text + ("(?= )" if ends else "")
        elif part:
            pattern += f"(?:{text}){{e<={edits}}}"
    return regex.compile(pattern)


class LicenseFinder:
    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
        self.phrases = phrases
        self.notices = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (marked, label) in enumerate(notices.items()):
            notice = marked.translate({ord("{"): None, ord("}"): None})
            edits = len(notice) // LETTERS_PER_EDIT
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            self.notices.append((notice, label, edits, notice_pattern(marked, edits)))
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((n, a))
        self.seeds = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def find(self, words: list[bytes]) -> list[Span]:
        """All exact phrases, then all notices within their edit bounds."""
        # One character for each byte: the patterns are ASCII, and offsets stay simple.
        text = f" {b' '.join(words).decode('latin-1')} "
        found = []
        for phrase, label in self.phrases.items():
            at, seen, word = text.find(f" {phrase} "), 0, 0
            while at >= 0:
                word += text.count(" ", seen, at)
                seen = at
                found.append(Span(label, True, word, word + phrase.count(" "), 0, 1.0))
                at = text.find(f" {phrase} ", at + 1)
        notices = []
        done = [0] * len(self.notices)
        for end, (length, places) in self.seeds.iter(text):
            for n, offset in places:
                notice, label, edits, pattern = self.notices[n]
                start = end - length + 1 - offset
                # A text may begin inside a notice, so the start may lie before it.
                if start + edits < done[n]:
                    continue
                low = max(done[n], start - edits)
                # One more character shows whether the last word ends.
                match = pattern.search(text, low, start + len(notice) + edits + 1)
                if match and sum(match.fuzzy_counts) <= edits:
                    done[n] = match.end()
                    wrong = sum(match.fuzzy_counts)
                    # A word's number is the count of spaces up to it, less the one before the text.
                    first = max(0, text.count(" ", 0, match.start() + 1) - 1)
                    last = max(first, text.count(" ", 0, match.end() - 1) - 1)
                    notices.append(Span(label, False, first, last, wrong, 1 - wrong / len(notice)))
        return found + without_inner(notices)


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """``(doc_id, n_words, spans)`` per document.

    A span has ``label``, ``exact`` (a phrase, else a notice within its edit
    bound), ``first_word`` and ``last_word`` (from 0), ``edits`` and ``score``
    (1 for an unchanged match, less by the share of edited letters).  Null
    and wordless texts have no words and no spans.  Repeated rows stay
    repeated; an empty table gives an empty result.
    """

    @pandas_udf(f"n_words long, spans array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = LicenseFinder(phrases, notices)
        for texts in batches:
            rows = []
            for text in texts:
                words = split_words(text)
                rows.append((len(words), [vars(s) for s in finder.find(words)]))
            yield pd.DataFrame(rows, columns=["n_words", "spans"])

    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
