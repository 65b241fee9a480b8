"""Repair the turn structure of conversations by the cheapest edits.

A conversation in order has an optional system turn and then user and assistant in
turn, ending with the assistant.  Blank and repeated turns are deleted; turns are
deleted, given another role or inserted where that is the cheapest way to order
(see ``edit_grammar``).

The edits depend on roles and faults alone, so they are found without the texts: each
turn is one symbol, and a task keeps one byte for each turn of a conversation.  The
texts are then sorted beside the edits and streamed, so a conversation of any length
passes in bounded memory.  Its turns do meet in one task, since a digest of the whole
conversation can only be made in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.edit_grammar import (
    BLANK, CLEAN, OTHER, REPEATED, ROLES, UNFINISHED, cheapest_edits, next_role, symbol,
)

#: Turns whose conversations share one grammar.
GRAMMAR_TURNS = 1 << 16

_FOUND = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_NAMES = ("user", "assistant")
# White space, as far as blank and unfinished turns go.
_SPACE = r"\x20\x09-\x0D"
_CHAIN = ["_conv", "_kind", "turn", "_key", "_key2"]
_HEAD, _TURN = 0, 1


def _prepared(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns that count, NULL roles and texts as one space, with two hashes that tell a turn's role and text."""
    named = turns.select(F.col(conv_id).alias("_conv"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    return named.withColumns({"_kind": F.lit(_TURN), "_key": F.xxhash64("role", "text"),
                              "_key2": F.xxhash64("text", F.lit(1), "role")})


def _symbols(prepared: DataFrame) -> DataFrame:
    """Each turn's place and symbol, without its text."""
    initial = F.instr(F.lit(ROLES), F.substring("role", 1, 1)) - 1
    speaker = F.when((F.col("role") == "") | (initial < 0), OTHER).otherwise(initial)
    blank = ~F.col("text").rlike(f"[^{_SPACE}]")
    finished = F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    tagged = prepared.select(*_CHAIN, speaker.alias("role"), blank.alias("blank"), finished.alias("finished"))
    # Turns of one text may be very many; the window streams them and keeps none.
    seen = F.row_number().over(Window.partitionBy("_conv", "_key", "_key2").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), BLANK).when(seen, REPEATED).when(F.col("finished"), CLEAN).otherwise(UNFINISHED)
    return tagged.select(*_CHAIN, (F.col("role") * 4 + fault).alias("symbol"))


class _Chain:
    """The turns of one conversation, as they pass in order."""

    def __init__(self, conv: object) -> None:
        self.conv, self.codes = conv, bytearray()
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def counts(self) -> tuple[int, ...]:
        """Missing turns; blank, repeated and unfinished ones; and neighbours who may not follow each other."""
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        faults = [sum(self.codes.count(symbol(role, fault)) for role in range(4)) for fault in (BLANK, REPEATED, UNFINISHED)]
        speakers = self.codes.translate(bytes(code // 4 if code < 16 else 0 for code in range(256)))
        # No allowed pair overlaps another of its kind, so plain counts are complete.
        allowed = sum(speakers.count(bytes(pair)) for pair in ((0, 1), (1, 2), (2, 1)))
        return gaps, *faults, max(len(speakers) - 1, 0) - allowed


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _edit_finder(schema: pa.Schema):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(chains: list[_Chain]) -> pa.RecordBatch:
            distinct = {bytes(chain.codes): 0 for chain in chains}
            edits = dict(zip(distinct, cheapest_edits(list(distinct)), strict=True))
            rows = [(chain.conv, *chain.counts(), *edits[bytes(chain.codes)]) for chain in chains]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        chains: list[_Chain] = []
        turns = 0
        for conv, kind, turn, code in _rows(batches):
            if not chains or chains[-1].conv != conv:
                if turns >= GRAMMAR_TURNS:
                    yield solved(chains)
                    chains, turns = [], 0
                chains.append(_Chain(conv))
                turns += 1
            if kind == _TURN:
                chains[-1].add(turn, code)
                turns += 1
        if chains:
            yield solved(chains)

    return find


class _Repaired:
    """The digest of one repaired conversation, made while its turns pass."""

    def __init__(self, found: tuple, audit: str) -> None:
        self.found, self.audit, self.at = found, audit, 0
        self.digest, self.lines, self.state = hashlib.sha256(), 0, 0

    def _say(self, role: str, text: str, speaker: int) -> None:
        self.digest.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
        self.lines, self.state = self.lines + 1, speaker + 1

    def insert(self) -> None:
        """Insert the turns that the edits want here."""
        while self.audit[self.at:self.at + 1] == "I":
            speaker = next_role(self.state)
            self._say(_NAMES[speaker - 1], "", speaker)
            self.at += 1

    def take(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self._say(role, text, ROLES.index(role[0]))
        elif edit == "R":
            speaker = next_role(self.state)
            self._say(_NAMES[speaker - 1], text, speaker)

    def row(self) -> tuple:
        self.insert()
        return *self.found, self.digest.hexdigest()


def _repairer(schema: pa.Schema):
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        done: list[tuple] = []
        current = None
        for conv, kind, role, text, *found in _rows(batches):
            if kind == _HEAD:
                if current:
                    done.append(current.row())
                if len(done) >= 4096:
                    yield batch(done)
                    done = []
                current = _Repaired((conv, *found), found[-1])
            else:
                current.take(role, text)
        if current:
            yield batch([*done, current.row()])

    return repair


def _arrow(df: DataFrame, added: str) -> tuple[str, pa.Schema]:
    """Spark and Arrow schema of a conversation's id and the ``added`` columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType([*df.select(F.col("_conv").alias("conv_id")).schema, *StructType.fromDDL(added)])
    return schema, to_arrow_schema(schema)


def _in_order(df: DataFrame) -> DataFrame:
    """Whole conversations, each in the order of its turns."""
    return df.repartition("_conv").sortWithinPartitions(*(F.col(name).asc_nulls_first() for name in _CHAIN))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with each conversation, and how it reads when it is put in order.

    One row per id in ``turns`` or in ``conversations``, which may name more:
    ``conv_id``; ``gaps``, the turn numbers missing between the first and the last;
    the number of ``blank``, ``duplicate`` and ``truncated`` turns, of which each
    turn counts once, for the first that applies; ``illegal``, neighbours whose roles
    may not follow each other; ``cost`` and ``audit``, the cheapest edits; and
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    Turns are ordered by number, NULL first; those with the same number lie in an
    order of their own, the same on every run, with equal turns side by side.  NULL
    roles and texts count as one space.  Turns without a conversation id form one
    conversation.  An id without turns has zeros, no edits and the digest of nothing.
    """
    prepared = _prepared(turns, conv_id, turn, role, text)
    symbols = _symbols(prepared)
    named = conversations.select(F.col(conv_id).alias("_conv")) if conversations is not None else prepared.select("_conv").limit(0)
    heads = _with_nulls(named.distinct().withColumn("_kind", F.lit(_HEAD)), symbols)
    schema, arrow = _arrow(prepared, _FOUND)
    edits = (_in_order(symbols.unionByName(heads)).select("_conv", "_kind", "turn", "symbol")
             .mapInArrow(_edit_finder(arrow), schema).withColumnRenamed("conv_id", "_conv"))
    found = [name for name in edits.columns if name != "_conv"]
    texts = prepared.select(*_CHAIN, "role", "text", *(F.lit(None).cast(edits.schema[name].dataType).alias(name) for name in found))
    streams = texts.unionByName(_with_nulls(edits.withColumn("_kind", F.lit(_HEAD)), texts))
    schema, arrow = _arrow(prepared, f"{_FOUND}, repaired_sha256 string")
    return _in_order(streams).select("_conv", "_kind", "role", "text", *found).mapInArrow(_repairer(arrow), schema)


def _with_nulls(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with the columns of ``like``, NULL where it lacks one."""
    def column(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(like.schema[name].dataType).alias(name)

    return df.select(*(column(name) for name in like.columns))
