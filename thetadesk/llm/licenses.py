"""Finds licence notices and evaluates licence expressions.

An Aho-Corasick automaton finds all notice phrases in one pass over the words of a text. Where
it meets an identifier tag, the expression behind the tag is parsed with two stacks
(shunting-yard) and evaluated against the licences that one accepts.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from thetadesk.llm.batches import map_texts

BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Wording that names a licence without the usual phrase.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
ACCEPTED = frozenset({"0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc-by-4.0", "cc0-1.0", "isc", "mit", "unlicense", "zlib"})
TAG = "spdx license identifier"
TAGGED = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+:()\- \t]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[^\s()]+")
#: A-Z become a-z, other ASCII signs than letters and digits become spaces.
TO_WORDS = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
STRENGTH = {"or": 1, "and": 2, "with": 3}
FIELDS = "n_words long, notices array<struct<phrase: string, label: string, word: long>>, expressions array<string>, identifiers array<string>, accepted boolean"


def postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order, or None if it is malformed."""
    out, stack, operand_next = [], [], True
    for token in TOKEN.findall(expression.lower()):
        if token == "(":
            if not operand_next:
                return None
            stack.append(token)
        elif token in STRENGTH or token == ")":
            if operand_next:
                return None
            while stack and stack[-1] != "(" and (token == ")" or STRENGTH[stack[-1]] >= STRENGTH[token]):
                out.append(stack.pop())
            if token == ")":
                if not stack:
                    return None
                stack.pop()
            else:
                stack.append(token)
                operand_next = True
        else:
            if not operand_next:
                return None
            out.append(token)
            operand_next = False
    if operand_next or "(" in stack:
        return None
    return out + stack[::-1]


def evaluate(expression: str, accepted: frozenset[str] = ACCEPTED) -> bool | None:
    """Whether the accepted licences satisfy the expression: one side of ``or``, both sides of
    ``and``; an exception after ``with`` only adds rights. None for a malformed expression."""
    parsed = postfix(expression)
    if parsed is None:
        return None
    stack: list[bool] = []
    for token in parsed:
        if token in STRENGTH:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left and right if token == "and" else left or right)
        else:
            stack.append(token in accepted)
    return stack[0]


def build_automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*phrases, TAG}:
        automaton.add_word(f" {phrase} ", (phrase, len(phrase) + 2))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton, phrases: dict[str, str], accepted: frozenset[str]) -> dict:
    """What ``scan`` returns for one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('latin-1')} "
    notices, tagged = [], False
    for end, (phrase, length) in automaton.iter(line):
        if phrase == TAG:
            tagged = True
        if phrase in phrases:
            notices.append({"phrase": phrase, "label": phrases[phrase], "word": line.count(" ", 0, end - length + 1)})
    expressions = [m.strip() for m in TAGGED.findall(text)] if tagged else []
    results = [evaluate(x, accepted) for x in expressions]
    parsed = [postfix(x) or [] for x in expressions]
    return {
        "n_words": len(words),
        "notices": notices,
        "expressions": expressions,
        "identifiers": sorted({t for p in parsed for t in p if t not in STRENGTH}),
        "accepted": all(results) if results and None not in results else None,
    }


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, accepted: frozenset[str] = ACCEPTED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence evidence of each document: its words, every notice phrase with its label and the
    word where it starts, the expressions behind identifier tags, the identifiers in them, and
    whether the accepted licences satisfy all of them (null without or with a malformed one).

    Phrases are lower-case words; words part at ASCII signs and spaces. Overlapping phrases all
    count. A null text counts as empty and has no words; repeated rows are each scanned.
    """
    phrases = {**BASE_PHRASES, **MORE_PHRASES} if phrases is None else phrases
    kinds = {"n_words": pa.int64(), "notices": pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])), "expressions": pa.list_(pa.string()), "identifiers": pa.list_(pa.string()), "accepted": pa.bool_()}
    made: list[ahocorasick.Automaton] = []

    def compute(texts):
        if not made:
            made.append(build_automaton(phrases))
        found = [scan_text(t.as_py(), made[0], phrases, accepted) for t in texts]
        return [pa.array([f[name] for f in found], kind) for name, kind in kinds.items()]

    return map_texts(docs, compute, FIELDS, id_col, text_col)
