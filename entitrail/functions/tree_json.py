"""Group-structure documents in Python: nested company nodes of any depth.

Spark's JSON functions stop at a few hundred levels, so these small readers run
inside tasks instead.  None of them recurses over the tree.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The fields of a node that are kept: owner named by it, own number, name, basis of ownership.
FIELDS = ("parentOrganisasjonsnummer", "organisasjonsnummer", "navn", "grunnlag")
_TOKEN = re.compile(r'\s*(?:([\[\]{},:])|("(?:[^"\\]|\\.)*"|[^\s\[\]{},:"]+)|$)')
Node = tuple[str | None, str | None, str | None, str | None]


def _scalar(text: str) -> object:
    return json.loads(text, parse_int=str, parse_float=str)


def _loads_deep(text: str) -> object:
    """``json.loads`` with a stack of its own, for documents too deep for it."""
    top: list = []
    stack, keys, at = [top], [None], 0
    while at < len(text):
        found = _TOKEN.match(text, at)
        if not found or len(stack) == 0:
            raise ValueError("broken JSON")
        at, (sign, value) = found.end(), found.groups()
        if sign in ("]", "}"):
            if type(stack.pop()) is not (list if sign == "]" else dict):
                raise ValueError("broken JSON")
            keys.pop()
        elif value is not None or sign in ("[", "{"):
            new = [] if sign == "[" else {} if sign == "{" else _scalar(value)
            if type(stack[-1]) is list:
                stack[-1].append(new)
            elif keys[-1] is None:
                keys[-1] = new
                continue
            else:
                stack[-1][keys[-1]], keys[-1] = new, None
            if sign:
                stack.append(new)
                keys.append(None)
    if len(stack) != 1 or len(top) != 1:
        raise ValueError("broken JSON")
    return top[0]


def load_tree(body: str | None) -> dict | None:
    """The top node of a document, or None if the body is not a JSON object.  Numbers stay text."""
    try:
        top = json.loads(body or "", parse_int=str, parse_float=str)
    except RecursionError:
        try:
            top = _loads_deep(body)
        except ValueError:
            return None
    except ValueError:
        return None
    return top if isinstance(top, dict) else None


def _text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value and value.encode("utf-8", "replace").decode()
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _fields(node: object) -> Node:
    return tuple(_text(node.get(f)) for f in FIELDS) if isinstance(node, dict) else (None,) * 4


def _children(node: object) -> list:
    below = node.get("children") if isinstance(node, dict) else None
    return below if isinstance(below, list) else []


def preorder(body: str | None) -> list[Node]:
    """The fields of every node of a document, each before its children."""
    top = load_tree(body)
    found, left = [], [top] if top is not None else []
    while left:
        node = left.pop()
        found.append(_fields(node))
        left.extend(reversed(_children(node)))
    return found


class DigestedTree:
    """A document whose nodes have digests, built from the leaves up.

    A digest covers the node's fields and the set of its children's digests, so
    equal branches have equal ones whatever the order of their children.
    """

    def __init__(self, body: str | None):
        top = load_tree(body)
        order, self.below = ([top], []) if top is not None else ([], [])
        for node in order:  # level by level; grows while it is read
            children = _children(node)
            self.below.append(range(len(order), len(order) + len(children)))
            order.extend(children)
        self.fields = [_fields(node) for node in order]
        self.digests: list[bytes] = [b""] * len(order)
        for i in range(len(order) - 1, -1, -1):
            own = json.dumps(self.fields[i]).encode() + b"".join(sorted({self.digests[c] for c in self.below[i]}))
            self.digests[i] = hashlib.blake2b(own, digest_size=16).digest()

    @property
    def digest(self) -> bytes:
        """The whole document's digest; empty if it is not readable."""
        return self.digests[0] if self.digests else b""

    def outside(self, known: set[bytes]) -> set[Node]:
        """The nodes outside all branches whose digests are known."""
        found, left = set(), [0] if self.digests else []
        while left:
            i = left.pop()
            if self.digests[i] not in known:
                found.add(self.fields[i])
                left.extend(self.below[i])
        return found


def tree_changes(before: str | None, after: str | None) -> tuple[set[Node], set[Node]]:
    """Nodes that only the later document holds, and those that only the earlier one does.

    Branches that both hold are skipped.  What is left of one document may still
    stand somewhere in the other, so it is looked up among all its nodes.
    """
    old, new = DigestedTree(before), DigestedTree(after)
    added, removed = new.outside(set(old.digests)), old.outside(set(new.digests))
    return added.difference(old.fields), removed.difference(new.fields)


def exploded(df: DataFrame, keep: Sequence[str], inputs: Sequence[str], fn: Callable, fields: str) -> DataFrame:
    """A row for each tuple that ``fn`` gives for a row's ``inputs``, beside the row's ``keep`` columns."""
    schema = T.StructType([df.schema[c] for c in keep] + T.StructType.fromDDL(fields).fields)
    made = [f.type for f in list(to_arrow_schema(schema))[len(keep) :]]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # few documents at a time: one may hold very many nodes
                part = batch.slice(at, 64)
                found = [list(fn(*x)) for x in zip(*(part.column(c).to_pylist() for c in inputs))]
                source = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                columns = list(zip(*(row for f in found for row in f))) or [()] * len(made)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(source) for c in keep] + [pa.array(c, t) for c, t in zip(columns, made)], schema.names
                )

    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(read, schema)
