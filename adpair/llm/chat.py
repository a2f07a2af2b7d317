"""Chat formatting by incremental black-box rendering.

A template is any function from a list of turns to text.  The operator renders
successive prefixes of a conversation and compares consecutive outputs: what a
turn adds is its span.  If an output does not start with the one before it,
the template rewrites history, and the turn says how much it replaces.

The result is one row per turn.  Rendering every prefix whole takes time that grows
with the square of the number of turns.  So each turn is first rendered after only
the ``CONTEXT`` turns before it.  If the pieces then join to the rendering of the
whole conversation and none of them replaces anything, they are taken.  If not, the
template looks further back, and every prefix is rendered whole.  A task holds one
conversation at a time.

Defined results:

* turns are ordered by ``turn`` (null first), then role and text; repeated rows
  are turns of their own; a null role or text is empty;
* an empty table gives an empty result; other input columns are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# A private-use character: a template passes it through like any letter.
PROBE = "\ue000"
CONTEXT = 3
BATCH = 2000

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that some chat model reads as control tokens.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_BROKEN_UP = re.compile(r"(?s)\\|(?=" + "|".join(map(re.escape, CONTROL)) + ").")
_TURN = re.compile(f"(?s){re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}")


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string and each own
    backslash doubled, so that no control string is left."""
    return _BROKEN_UP.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given: single backslashes go, pairs become one."""
    return re.sub(r"\\(\\?)", r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text between control tokens."""
    return "".join(f"{START}{escape(role)}{MIDDLE}{escape(text)}{END}" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` has formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def render_turn(template: Template, before: list[Turn], turn: Turn) -> tuple[str, int, int, int]:
    """What ``turn`` adds after ``before``, where its text stands in that, and
    how many characters of the earlier output it replaces.

    The text is found by rendering the turn again with a probe for its text:
    what stands before and after the probe frames the text."""
    earlier = template(before) if before else ""
    now = template([*before, turn])
    kept = _shared(earlier, now)
    piece = now[kept:]
    probed = template([*before, (turn[0], PROBE)])
    head, found, tail = probed[_shared(earlier, probed):].partition(PROBE)
    if not found or not piece.startswith(head) or not piece.endswith(tail):
        return piece, 0, 0, len(earlier) - kept
    return piece, len(head), len(piece) - len(tail), len(earlier) - kept


def render_conversation(template: Template, turns: list[Turn]) -> list[tuple[str, int, int, int]]:
    """What ``render_turn`` gives for each of ``turns`` after all those before it."""
    try:
        near = [render_turn(template, turns[max(0, i - CONTEXT):i], turn) for i, turn in enumerate(turns)]
        if len(turns) <= CONTEXT + 1 or not any(r for *_, r in near) and "".join(piece for piece, *_ in near) == template(turns):
            return near
    except Exception:  # the template may refuse a conversation that starts in the middle
        pass
    return [render_turn(template, turns[:i], turn) for i, turn in enumerate(turns)]


FORMATTED = "conv_id long, position long, role string, piece string, text_start long, text_end long, learn boolean, replaced long"


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) formatted, one row per turn.

    ``piece`` is what the turn adds to its conversation: joined in the order of
    ``position`` (from 0) the pieces are the formatted text.  ``text_start`` and
    ``text_end`` bound the turn's own text in it, ``learn`` says whether the
    loss mask covers that text, and ``replaced`` counts the characters that the
    turn takes back from the end of the text so far (0 unless the template
    rewrites history).  Rows of a conversation follow each other in one
    partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        rows = []
        for conv_id, own in groupby(given, key=lambda row: row[0]):
            said = [(role, text) for _, role, text in own]
            rendered = render_conversation(template, said)
            rows += ((conv_id, n, role, piece, start, end, role in learn_roles, replaced)
                     for n, ((role, _), (piece, start, end, replaced)) in enumerate(zip(said, rendered)))
            if len(rows) >= BATCH:
                yield laid(rows)
                rows = []
        yield laid(rows)

    def laid(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds.values())], list(kinds))

    whole, text = pa.int64(), pa.string()
    kinds = {"conv_id": whole, "position": whole, "role": text, "piece": text, "text_start": whole, "text_end": whole,
             "learn": pa.bool_(), "replaced": whole}
    own = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, FORMATTED)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def read_back(formatted: DataFrame) -> DataFrame:
    """What conversations formatted by ``marked_turns`` hold, one row each, read
    from the formatted text alone: the number of turns, a digest of their roles
    and texts, and length and digest of the text under the loss mask.

    ``formatted`` is the direct result of ``format_conversations``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
        done = []
        for conv_id, pieces in groupby(rows, key=lambda row: row[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, piece, start, end, learn in pieces:
                for role, text in read_turns(piece):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                if learn:
                    learned = unescape(piece[start:end])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(piece)
            done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(done) == 5000:
                yield _digest_batch(done)
                done = []
        yield _digest_batch(done)

    names = ("conv_id", "piece", "text_start", "text_end", "learn")
    return formatted.select(*names).mapInArrow(run, DIGESTS)


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [field.split() for field in DIGESTS.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), pa.int64() if kind == "long" else pa.string()) for c, (_, kind) in zip(columns, fields)],
        [name for name, _ in fields])
