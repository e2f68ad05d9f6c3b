"""Prefix tree of conversations: which openings they share, and what sharing them saves.

Every turn becomes a 16-byte id, most significant byte first, and every conversation
the string of its turns' ids. Sorted by that string, conversations with a common
opening lie side by side. Each task cuts its stretch of them into blocks and builds an
adaptive radix tree of each: nodes change their layout as they gain children, and a
stretch without a branch is one edge. Only depths that end a turn become rows.

A node whose conversations all lie in one block is finished there. The others start
the block's first or last conversation, so each block hands on those two paths. One
streamed pass in sort order joins the paths; it keeps one path of nodes in memory, and
reads two rows a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

# Bytes of a turn's id.
WIDTH = 16
# Conversations, and bytes of their ids, that one tree holds at most (one conversation at least).
BLOCK_ROWS, BLOCK_BYTES = 20_000, 16 << 20

_NODE = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PART = "n long, least long, children long, leaves long, saved long, size long, ends string"
_BLOCK = (f"node struct<{_NODE}, parent_conv_id long, parent binary>, "
          f"path struct<turns: binary, conv_id: long, top: long, parts: array<struct<{_PART}>>>")


class Tree:
    """A node of the radix tree with the edge that leads to it.

    The edge's bytes are those of the conversation ``first``, up to ``end``. Up to 16
    children are found by a search through their labels, up to 48 through an index
    of all 256 bytes, and more lie in a table of 256 places.
    """

    __slots__ = ("first", "last", "start", "end", "ends", "labels", "kids", "above", "total")

    def __init__(self, first: int, last: int, end: int) -> None:
        self.first, self.last, self.start, self.end = first, last, -1, end
        self.ends, self.labels, self.kids = [], b"", []

    def slot(self, label: int) -> int:
        """Place of the child with ``label`` in ``kids``, or -1."""
        if len(self.kids) <= 16:
            return self.labels.find(label)
        if len(self.kids) <= 48:
            return self.labels[label] - 1
        return label if self.kids[label] else -1

    def add(self, label: int, kid: Tree) -> None:
        n = len(self.kids)
        if n == 256:
            self.kids[label] = kid
            return
        if n < 16:
            self.labels += bytes([label])
        elif n < 48:
            index = bytearray(256)
            if n == 16:
                for at, known in enumerate(self.labels):
                    index[known] = at + 1
            else:
                index[:] = self.labels
            index[label] = n + 1
            self.labels = bytes(index)
        else:
            table = [self.kids[at - 1] if at else None for at in self.labels]
            table[label] = kid
            self.labels, self.kids = b"", table
            return
        self.kids.append(kid)


def _common(a: bytes, b: bytes, start: int, end: int) -> int:
    """End of the stretch from ``start`` in which both agree."""
    if a[start:end] == b[start:end]:
        return end
    while end - start > 1:
        middle = (start + end) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle
    return start


def grow(keys: list[bytes]) -> Tree:
    """Radix tree of ``keys``; each node lists the positions of the keys that end at it."""
    root = Tree(0, 0, 0)
    for row, key in enumerate(keys):
        node = root
        while True:
            node.last, at = row, node.end
            if at == len(key):
                node.ends.append(row)
                break
            slot = node.slot(key[at])
            if slot < 0:
                leaf = Tree(row, row, len(key))
                leaf.ends.append(row)
                node.add(key[at], leaf)
                break
            kid = node.kids[slot]
            edge = keys[kid.first]
            end = _common(edge, key, at, min(kid.end, len(key)))
            if end < kid.end:
                fork = Tree(kid.first, kid.last, end)
                fork.add(edge[end], kid)
                node.kids[slot] = kid = fork
            node = kid
    return root


def _opening_ids(key: bytes) -> list[bytes]:
    """One digest for each number of first turns, none included."""
    digest, out = hashlib.sha256(), []
    for at in range(0, len(key) + 1, WIDTH):
        out.append(digest.digest()[:WIDTH])
        digest.update(key[at : at + WIDTH])
    return out


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def block_rows(keys: list[bytes], ids: list[int], sizes: list[list[int]]) -> Iterator[dict]:
    """Finished nodes of a sorted block of conversations, and its first and last path with their sums so far."""
    root, last = grow(keys), len(keys) - 1
    nodes, root.above = [root], root
    for node in nodes:
        aligned = node is root or node.end // WIDTH > node.start // WIDTH
        for kid in node.kids:
            if kid:
                kid.start, kid.above = node.end, node if aligned else node.above
                nodes.append(kid)
    outer = lambda node: node.first == 0 or node.last == last
    finished, paths = [], ([], [])
    for node in reversed(nodes):
        kids = [kid for kid in node.kids if kid]
        n = len(node.ends) + sum(kid.total[0] for kid in kids)
        least = min([ids[row] for row in node.ends] + [kid.total[1] for kid in kids])
        children, leaves, saved = (sum(kid.total[k] for kid in kids) for k in (2, 3, 4))
        for depth in range(node.end // WIDTH, node.start // WIDTH, -1):
            ends = [ids[row] for row in node.ends] if depth * WIDTH == node.end else []
            size = sizes[node.first][depth - 1] if depth else 0
            if outer(node):
                paths[node.first > 0].append({"n": n, "least": least, "children": children, "leaves": leaves, "saved": saved,
                                              "size": size, "ends": ",".join(map(str, ends))})
                children = leaves = saved = 0
                continue
            leaves, saved = leaves or 1, saved + (n - 1) * size
            finished.append((node, {"depth": depth, "conv_id": least, "n_convs": n, "n_children": children, "n_leaves": leaves,
                                    "saved_tokens": saved, "ends_sha256": _digest(ends)}))
            children = 1
        node.total = n, least, children, leaves, saved
    openings = [_opening_ids(keys[0]), _opening_ids(keys[last])]
    for node, row in finished:
        up = row["depth"] - 1
        parent = node if up > node.start // WIDTH else node.above
        known = not outer(parent)
        row["parent_conv_id"] = parent.total[1] if known else None
        row["parent"] = None if known else openings[parent.first > 0][up]
        yield {"node": row}
    for row, parts in zip((0, last), paths):
        if parts:
            top = len(keys[row]) // WIDTH + 1 - len(parts)
            yield {"path": {"turns": keys[row], "conv_id": ids[row], "top": top, "parts": parts[::-1]}}


def join_paths(paths: Iterator[dict]) -> Iterator[dict]:
    """Nodes that several blocks share, from the blocks' paths in sort order; only one path is kept open."""
    turns, stack = b"", []

    def close() -> dict:
        node = stack.pop()
        leaves, saved = node["leaves"] or 1, node["saved"] + (node["n"] - 1) * node["size"]
        if stack:
            above = stack[-1]
            above["children"], above["leaves"], above["saved"] = above["children"] + 1, above["leaves"] + leaves, above["saved"] + saved
        return {"depth": len(stack), "conv_id": node["least"], "n_convs": node["n"], "n_children": node["children"], "n_leaves": leaves,
                "saved_tokens": saved, "ends_sha256": node["ends"].hexdigest(), "opening": node["opening"].digest()[:WIDTH],
                "parent": stack[-1]["opening"].digest()[:WIDTH] if stack else None}

    for path in paths:
        key = path["turns"]
        while len(stack) > 1 + _common(turns, key, 0, min(len(turns), len(key))) // WIDTH:
            yield close()
        turns = key
        for depth, part in enumerate(path["parts"], path["top"]):
            if depth == len(stack):
                opening = stack[-1]["opening"].copy() if stack else hashlib.sha256()
                opening.update(key[(depth - 1) * WIDTH : depth * WIDTH] if depth else b"")
                stack.append({"n": 0, "least": part["least"], "children": 0, "leaves": 0, "saved": 0, "size": part["size"],
                              "ends": hashlib.sha256(), "any": False, "opening": opening})
            node = stack[depth]
            node["least"] = min(node["least"], part["least"])
            for name in ("n", "children", "leaves", "saved"):
                node[name] += part[name]
            if part["ends"]:
                node["ends"].update(("," * node["any"] + part["ends"]).encode())
                node["any"] = True
    while stack:
        yield close()


def _arrow(schema: str, example: DataFrame) -> pa.Schema:
    """The Arrow form of a schema, as Spark itself would send it."""
    return example.sparkSession.createDataFrame([], schema).toArrow().schema


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 2000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def turn_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the ids of its turns in order as one binary string, and the turns' lengths in characters."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    identity = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    rows = turns.select("conv_id", F.struct("turn", identity.alias("id"), F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.id", "")).alias("turns"), F.col("t.size").alias("sizes")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct opening of ``turns (conv_id, turn, role, text)``.

    An opening is a sequence of first turns, the empty one (depth 0) included. Turns
    count as equal when role and text are. ``conversations (conv_id)`` may name more
    conversations, which have no turns. Columns of the result:

    - ``conv_id``, ``depth``: the smallest conversation with this opening, and its number of turns
    - ``parent_conv_id``: ``conv_id`` of the opening that is one turn shorter
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that have the opening, openings
      one turn longer, and openings below it (or itself) that no other continues
    - ``saved_tokens``: characters stored once instead of once per conversation, for all
      last turns of this opening and those below it
    - ``ends_sha256``: digest of the ids, in order, of conversations that are just this opening

    Turns without a number come first, and those of equal number are ordered by a digest.
    A null role or text is an empty one. Rows without a conversation are left out, and so
    are other columns. No conversations give no rows. One conversation's turns, about
    50 bytes each, must fit into the memory of a task.
    """
    checkpoint_dir(turns.sparkSession)
    block, shared = _arrow(_BLOCK, turns), f"{_NODE}, opening binary, parent binary"
    shared_schema = _arrow(shared, turns)

    def build(batches):
        def blocks():
            keys, ids, sizes, held = [], [], [], 0
            for batch in batches:
                for row in batch.to_pylist():
                    if len(keys) == BLOCK_ROWS or held > BLOCK_BYTES:
                        yield from block_rows(keys, ids, sizes)
                        keys, ids, sizes, held = [], [], [], 0
                    keys.append(row["turns"])
                    ids.append(row["conv_id"])
                    sizes.append(row["sizes"])
                    held += len(row["turns"])
            if keys:
                yield from block_rows(keys, ids, sizes)

        return _batches(blocks(), block)

    def join(batches):
        return _batches(join_paths(row for batch in batches for row in batch.to_pylist()), shared_schema)

    built = (turn_strings(turns, conversations).repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
             .mapInArrow(build, _BLOCK).checkpoint())
    outer = (built.where("path is not null").select("path.*").repartition(1).sortWithinPartitions("turns", "conv_id")
             .mapInArrow(join, shared).checkpoint())
    inner = built.where("node is not null").select("node.*")
    parents = outer.select(F.col("opening").alias("parent"), F.col("conv_id").alias("above"))
    open_ = inner.where("parent is not null").unionByName(outer.drop("opening"), allowMissingColumns=True)
    found = open_.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.where("parent is null").select(columns).unionByName(found.select(columns))
