"""License scans: phrases that name a license, and templates of license wording compiled to token automata."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from webdigest.llm.texts import text_udf, with_text_results

# A phrase and the label it gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_PUBLISHED = "[as published by the free software foundation] [either]"

# Templates by label, from the licenses' own texts and the notices that they ask for; | parts several of a label. Words
# must stand as written; [ ] holds words that may be missing, and {n} stands for up to n words of any kind, such as a name
# or a year.
TEMPLATES = {
    "apache-2.0": (
        "under the apache license version 2 0 | apache license version 2 0 january 2004 | each contributor hereby grants to you a"
        " perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative"
        " works of publicly display publicly perform sublicense and distribute the work"
    ),
    "gpl-2.0": f"under the [terms of the] gnu general public license {_PUBLISHED} version 2 | gnu general public license version 2 june 1991",
    "gpl-3.0": f"under the [terms of the] gnu general public license {_PUBLISHED} version 3 | gnu general public license version 3 29 june 2007",
    "lgpl-2.1": f"under the [terms of the] gnu lesser general public license {_PUBLISHED} version 2 1 | gnu lesser general public license version 2 1 february 1999",
    "lgpl-3.0": f"under the [terms of the] gnu lesser general public license {_PUBLISHED} version 3 | gnu lesser general public license version 3 29 june 2007",
    "agpl-3.0": f"under the [terms of the] gnu affero general public license {_PUBLISHED} version 3 | gnu affero general public license version 3 19 november 2007",
    "mpl-1.1": "subject to the mozilla public license version 1 1",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0 | under the [terms of the] mozilla public license [version] [v] 2 0 | mozilla public license version 2 0 1 definitions",
    "mit-notice": "[released] [licensed] [distributed] under the [terms of the] mit license",
} | {
    f"cc-{short.replace(' ', '-')}-{version}.0": (
        f"under [a] [the] [creative commons] cc {short} [license] [international] {version} 0"
        f" | under [a] [the] creative commons {name} [license] [international] {version} 0"
    )
    for short, name in {
        "by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives", "by nc": "attribution noncommercial",
        "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives",
    }.items()
    for version in (3, 4)
} | {
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions the above copyright"
        " notice and this permission notice [including the next paragraph] shall be included in all copies or substantial"
        " portions of the software"
    ),
    "isc-text": (
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-2-clause-text": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met [1] redistributions of source code must retain the above copyright notice this list"
        " of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright"
        " notice this list of conditions and the following disclaimer in the documentation and or other materials provided"
        " with the distribution"
    ),
    "bsd-3-clause-clause": (
        "neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission"
    ),
}

# Lower-cases A-Z; whatever is no digit, letter or non-ASCII byte parts words.
_TO_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


@dataclass(frozen=True)
class Automaton:
    """States 0 to n; ``words[s]`` is the word that leads from s to s+1, or None for any word.

    ``skips[s]`` are the states that s reaches without reading a word.
    """

    words: tuple
    skips: tuple
    first: bytes

    def match(self, words: list[bytes], start: int) -> int:
        """End of the longest match from ``start``, or -1."""
        now, end = self._closed({0}), -1
        for at in range(start, len(words) + 1):
            if len(self.words) in now:
                end = at
            if at == len(words) or not now:
                break
            now = self._closed({s + 1 for s in now if s < len(self.words) and self.words[s] in (None, words[at])})
        return end

    def _closed(self, states: set) -> set:
        todo, found = list(states), set(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return found


def compile_template(template: str) -> Automaton:
    """The automaton of a template; its longest run of mandatory words (``first``) must be in a text that matches."""
    words: list = []
    skips: list[list[int]] = [[]]
    runs, run = [], []
    for part in re.findall(r"\[[^]]*\]|\{\d+\}|[^\s\[\]{}]+", template.lower()):
        if part[0] in "[{":
            runs, run = [*runs, run], []
            new = part[1:-1].encode().split() if part[0] == "[" else [None] * int(part[1:-1])
            end = len(words) + len(new)
            # An optional region is left out whole; a replaceable one may end after any of its words.
            leave = [len(words)] if part[0] == "[" else range(len(words), end)
            words += new
            skips += [[] for _ in new]
            for s in leave:
                skips[s].append(end)
        else:
            words.append(part.encode())
            skips.append([])
            run.append(part.encode())
    runs.append(run)
    return Automaton(tuple(words), tuple(map(tuple, skips)), b" ".join(max(runs, key=len)))


def scan(text: bytes, phrases: dict[bytes, str], automata: list[tuple[str, Automaton]]) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = text.translate(_TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    places, labels, matched = [], set(), set()
    for phrase, label in phrases.items():
        at = joined.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(joined.count(b" ", 0, at))
            labels.add(label)
            at = joined.find(b" " + phrase + b" ", at + 1)
    for label, automaton in automata:
        if joined.find(b" " + automaton.first + b" ") < 0:
            continue
        starts = automaton._closed({0})
        heads = {automaton.words[s] for s in starts if s < len(automaton.words)}
        if any(w in heads and automaton.match(words, i) > i for i, w in enumerate(words)):
            matched.add(label)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(labels)), ",".join(sorted(labels | matched)), 1.0 if matched else 0.5 if labels else 0.0,
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``docs`` with what each whole text says of licenses.

    Words are lower-cased runs of digits, a-z and non-ASCII characters.
    ``n_base`` counts all places of ``phrases``, ``first_word`` and
    ``last_word`` are the smallest and largest of them in words from 0, else
    null.  ``base_labels`` are the phrases' labels and ``labels`` those of
    matching ``templates`` too.  ``score`` is 1 if a template matches, 0.5 if
    only a phrase is there, else 0.  Null counts as empty.  Columns of ``docs``
    that have the name of a result give way.
    """
    fields = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    )
    as_bytes = {p.encode(): label for p, label in phrases.items()}
    automata = [(label, compile_template(t)) for label, several in templates.items() for t in several.split("|")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(texts: pa.Array):
        rows = [scan(t, as_bytes, automata) for t in texts.cast(pa.binary()).to_pylist()]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]

    return with_text_results(docs, text_udf(run, fields), fields)
