"""Groups of documents with the same text, owned by one of them.

Whole texts go into compressed radix tries, whose terminal nodes hold the
document that stays.  Each task first merges the copies it reads itself, so
a text with very many copies reaches the next step once per task and not once
per row.  Texts that share their length and checksum with another task's then
meet in one partition and are merged in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.token_ids import slices
from ledgerflow.runtime import cut_lineage

BLANKS = b" \t\n\v\f\r"
# The bytes that continue a UTF-8 character; all others begin one.
CONTINUING = bytes(range(0x80, 0xC0))
MOST_BYTES = 64_000_000  # of text that a trie holds before it sheds subtrees


class Node:
    """``label`` leads here from the parent; ``owner`` is set where a text ends."""

    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes, owner=None):
        self.label, self.owner = label, owner
        self.children: dict[int, Node] = {}


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie over byte strings; ``size`` is the length of all its labels."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def find(self, text: bytes) -> Node:
        """The node where ``text`` ends, inserted if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(child.label)
                return child
            if not text.startswith(child.label, at):
                same = _shared(child.label, text[at:at + len(child.label)])
                upper = node.children[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        return node

    def shed(self, most: int) -> Iterator[tuple[bytes, object]]:
        """Take out whole subtrees below the root until labels of at most ``most`` bytes are left; yield their texts and owners."""
        if self.root.owner is not None and most == 0:
            yield b"", self.root.owner
            self.root.owner = None
        while self.size > most:
            todo = [(b"", self.root.children.popitem()[1])]
            while todo:
                before, node = todo.pop()
                text = before + node.label
                self.size -= len(node.label)
                if node.owner is not None:
                    yield text, node.owner
                todo.extend((text, child) for child in node.children.values())


_READ = pa.schema([("terminal", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()), ("text_sha256", pa.string()),
                   ("n_chars", pa.int64()), ("n_rows", pa.int64()), ("length", pa.int64()), ("checksum", pa.int64()),
                   ("body", pa.binary())])


def _rank(n_chars: int, doc_id: int | None, row: int) -> tuple:
    """The smallest rank stays: most characters, then the smallest id; rows without one come last."""
    return -n_chars, doc_id is None, doc_id or 0, row


def _merge_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document, and one with ``body`` for each distinct text the task has met."""
    trie, numbers = Trie(), count(TaskContext.get().partitionId() << 36)

    def owners(most: int) -> Iterator[pa.RecordBatch]:
        found = []
        for body, (terminal, rank, n_rows) in trie.shed(most):
            found.append({"terminal": terminal, "row": rank[3], "doc_id": None if rank[1] else rank[2], "n_chars": -rank[0], "n_rows": n_rows,
                          "length": len(body), "checksum": xxh3_64_intdigest(body) - 2**63, "body": body})
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, _READ)
                found = []
        yield pa.RecordBatch.from_pylist(found, _READ)

    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for first, texts in slices(batch.column("text")):
            rows = []
            for doc_id, text in zip(ids[first:], texts):
                body = (text or b"").translate(None, BLANKS)
                node, row = trie.find(body), next(numbers)
                rank = _rank(len((text or b"").translate(None, CONTINUING)), doc_id, row)
                terminal, best, n_rows = node.owner or (row, rank, 0)
                node.owner = terminal, min(best, rank), n_rows + 1
                rows.append({"terminal": terminal, "row": row, "doc_id": doc_id, "text_sha256": hashlib.sha256(body).hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, _READ)
            if trie.size > MOST_BYTES:
                yield from owners(MOST_BYTES // 2)
    yield from owners(0)


_MERGED = pa.schema([("terminal", pa.int64()), ("keep_row", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _merge_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the texts of different tasks; rows come ordered by length and checksum, so a trie holds those of one key only."""
    trie, key = Trie(), None

    def groups() -> Iterator[pa.RecordBatch]:
        for _, (terminals, rank, n_rows) in trie.shed(0):
            n = len(terminals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terminals, pa.int64()), pa.array([rank[3]] * n, pa.int64()),
                 pa.array([None if rank[1] else rank[2]] * n, pa.int64()), pa.array([n_rows] * n, pa.int64())], schema=_MERGED)

    for batch in batches:
        for terminal, row, doc_id, n_chars, n_rows, length, checksum, body in zip(*(column.to_pylist() for column in batch.columns)):
            if (length, checksum) != key:
                yield from groups()
                key = length, checksum
            node, rank = trie.find(body), _rank(n_chars, doc_id, row)
            terminals, best, before = node.owner or ([], rank, 0)
            terminals.append(terminal)
            node.owner = terminals, min(best, rank), before + n_rows
    yield from groups()


def same_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are the same if they are once all blanks and line ends are deleted;
    the hash is that of the rest.  Of the same texts, the row with the most
    characters stays, then the one with the smallest doc_id.  A null text
    counts as empty, and empty texts are the same.  Of rows that repeat a
    doc_id, each is judged on its own and one stays at most for each text; a
    null doc_id stays only if no other row does.  Further columns are left
    out; an empty table gives no rows.
    """
    columns = "terminal long, row long, doc_id long, text_sha256 string, n_chars long, n_rows long, length long, checksum long, body binary"
    read = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                       .mapInArrow(_merge_read, columns), "texts-by-task")
    texts = read.where("n_rows is not null").select("terminal", "row", "doc_id", "n_chars", "n_rows", "length", "checksum", "body")
    # Only texts of the same length and checksum can be the same; the others' bytes need not move.
    several = texts.groupBy("length", "checksum").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (texts.join(several, ["length", "checksum"], "left_semi").select(texts.columns)
           .repartition(parts, "length", "checksum").sortWithinPartitions("length", "checksum")
           .mapInArrow(_merge_tasks, "terminal long, keep_row long, keep_id long, group_size long"))
    alone = texts.join(several, ["length", "checksum"], "left_anti").select(
        "terminal", F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id"), F.col("n_rows").alias("group_size"))
    # Copies of one text are spread over the terminals of all tasks, so no key holds more than one task's share.
    return (read.where("n_rows is null").select("terminal", "row", "doc_id", "text_sha256")
            .join(alone.unionByName(met), "terminal")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))
