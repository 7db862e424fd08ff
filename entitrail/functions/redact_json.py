"""Removal of a company's particulars from JSON text, leaving all other text as it is."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from entitrail.functions.tree_json import load_tree

NUMBER = "organisasjonsnummer"
#: Fields that stay: numbers, dates, what marks a deletion, and what holds other companies.
KEPT = (
    NUMBER,
    "parentOrganisasjonsnummer",
    "respons_klasse",
    "registreringsdatoEnhetsregisteret",
    "slettedato",
    "grunnlag",
    "children",
    "_embedded",
    "_links",
)
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"?|[{}\[\]]|[^\s{}\[\]:,"]+', re.DOTALL)


class _Open:
    """An object or list whose end has not been read yet."""

    def __init__(self, start: int, is_object: bool):
        self.start, self.is_object = start, is_object
        self.key: str | None = None
        self.number: str | None = None
        self.particulars: list[tuple[int, int]] = []

    def add(self, start: int, end: int, text: str | None) -> None:
        """A key or value of this object; ``text`` is None for nested values."""
        if not self.is_object:
            return
        if self.key is None:
            self.key = text or ""
            return
        if self.key == NUMBER:
            self.number = text
        elif self.key not in KEPT:
            self.particulars.append((start, end))
        self.key = None


def _text(token: str) -> str:
    try:
        return json.loads(token) if token[0] == '"' else token
    except ValueError:
        return token.strip('"')


def redact(body: str | None, erased: Collection[str], owner: str | None = None) -> str | None:
    """``body`` with null for all that objects of the ``erased`` companies say beside :data:`KEPT`.

    Works at any depth and on documents that were cut off.  ``owner`` is the
    company a lookup asked for: a top object without a number counts as its own,
    and if it is erased, a body that is no JSON object becomes None.
    """
    if body is None or (owner in erased and load_tree(body) is None):
        return None
    stack: list[_Open] = []
    cuts: list[tuple[int, int]] = []

    def close(end: int) -> None:
        done = stack.pop()
        number = owner if done.number is None and not stack else done.number
        if number in erased:
            cuts.extend(done.particulars)
        if stack:
            stack[-1].add(done.start, end, None)

    for found in _TOKEN.finditer(body):
        token = found.group()
        if token in ("{", "["):
            stack.append(_Open(found.start(), token == "{"))
        elif token in ("}", "]"):
            if stack:
                close(found.end())
        elif stack:
            stack[-1].add(found.start(), found.end(), _text(token))
    while stack:
        close(len(body))

    parts, at = [], 0
    for start, end in sorted(cuts):
        if start >= at:  # otherwise inside a value that is gone already
            parts += [body[at:start], "null"]
            at = end
    return "".join([*parts, body[at:]])
