"""Recovering the turns of plain-text chat transcripts.

Transcripts mark speakers in many ways, and not always. A hidden Markov model
reads a transcript line by line. Its hidden states say who speaks and whether
the line opens a turn; what it sees of a line is the speaker marker, if any, how
long the line is and whether it asks something. The likeliest sequence of states
(Viterbi) gives the turns, which are then written in one canonical form.

The model is estimated by counting over conversations whose roles are known.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import append_columns

ROLES = ("system", "user", "assistant")
# Words that transcripts use for each role.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompter"),
    "assistant": ("assistant", "ai", "bot", "model", "answer", "a", "gpt"),
}
_ROLE_OF = {word: role for role, words in MARKERS.items() for word in words}
_MARKER = re.compile(r"^\s*(?:[#>*\[<|]+\s*)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                     + r")\s*(?:[\]>*|]*\s*:[*]*|[\]>|]+|$)\s*", re.IGNORECASE)
# How likely a turn opens with its role's marker, another role's, or none; and
# how likely a line inside a turn looks like a marker.
OWN_MARKER, OTHER_MARKER, INNER_MARKER = 0.8, 0.005, 0.005
LENGTHS = (40, 120, 400)


def marker_of(line: str) -> tuple[str | None, str]:
    """The role that a line's marker names, and the line without the marker."""
    found = _MARKER.match(line)
    return (_ROLE_OF[found[1].lower()], line[found.end():]) if found else (None, line)


def look_of(line: str) -> int:
    """Length class and whether a question mark ends the line."""
    line = line.strip()
    return 2 * sum(len(line) > n for n in LENGTHS) + line.endswith("?")


@dataclass(frozen=True)
class TranscriptModel:
    """Log-probabilities; roles in the order of ``ROLES``."""

    first: np.ndarray  # role of the first turn
    after: np.ndarray  # role of a turn, given the role before
    more: np.ndarray  # whether a turn of a role goes on for another line
    looks: np.ndarray  # look of a line, given the role


def _look(line: Column) -> Column:
    line = F.trim(line)
    return 2 * sum((F.length(line) > n).cast("int") for n in LENGTHS) + line.endswith("?").cast("int")


def fit_model(conversations: DataFrame) -> TranscriptModel:
    """Count turns and lines of ``conversations`` (conv_id, turn, role, text) with known roles.

    Every count starts at one, so an empty table gives an even model.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    turns = conversations.where(F.col("role").isin(*ROLES)).select("conv_id", "turn", role.cast("int").alias("role"), "text")
    before = F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn", "role"))
    first, after = np.ones(3), np.ones((3, 3))
    for r in turns.select("role", before.alias("before")).groupBy("role", "before").count().collect():
        if r.before is None:
            first[r.role] += r["count"]
        else:
            after[r.before, r.role] += r["count"]
    looks, number = np.ones((3, 2 * len(LENGTHS) + 2)), np.ones(3)
    lines = turns.select("role", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    for r in lines.groupBy("role", _look(F.col("line")).alias("look")).count().collect():
        looks[r.role, r.look] += r["count"]
    for r in turns.groupBy("role").count().collect():
        number[r.role] += r["count"]
    share = np.clip(1 - number / looks.sum(axis=1), 0.05, 0.95)
    return TranscriptModel(np.log(first / first.sum()), np.log(after / after.sum(axis=1, keepdims=True)),
                           np.log(np.stack([1 - share, share])), np.log(looks / looks.sum(axis=1, keepdims=True)))


def decode(lines: list[str], model: TranscriptModel) -> list[tuple[int, bool]]:
    """The likeliest role of every line and whether it opens a turn."""
    roles = len(ROLES)
    none = np.log(1 - OWN_MARKER - (roles - 1) * OTHER_MARKER)
    back = np.empty((len(lines), 2 * roles), dtype=np.int64)
    best = None
    # States 0 to 2 open a turn of a role, states 3 to 5 go on with it.
    for at, line in enumerate(lines):
        marked, rest = marker_of(line)
        opening = np.full(roles, none if marked is None else np.log(OTHER_MARKER))
        if marked is not None:
            opening[ROLES.index(marked)] = np.log(OWN_MARKER)
        inner = np.log(1 - INNER_MARKER if marked is None else INNER_MARKER)
        seen = model.looks[:, look_of(rest)]
        if best is None:
            best = np.concatenate([model.first + opening + seen, np.full(roles, -np.inf)])
            continue
        role_before = np.maximum(best[:roles], best[roles:])
        state_before = np.where(best[:roles] >= best[roles:], 0, roles) + np.arange(roles)
        opened = (role_before + model.more[0])[:, None] + model.after
        source = opened.argmax(axis=0)
        back[at, :roles], back[at, roles:] = state_before[source], state_before
        best = np.concatenate([opened.max(axis=0) + opening + seen, role_before + model.more[1] + inner + seen])
    path = [int(best.argmax())] if lines else []
    for at in range(len(lines) - 1, 0, -1):
        path.append(int(back[at, path[-1]]))
    return [(state % roles, state < roles) for state in reversed(path)]


def parse_transcript(text: str | None, model: TranscriptModel) -> list[tuple[str, str]]:
    """The turns of a transcript as (role, text); none for a null or blank one."""
    if not text or not text.strip():
        return []
    lines = text.strip("\n").split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, (role, opens) in zip(lines, decode(lines, model), strict=True):
        if opens:
            turns.append((ROLES[role], [marker_of(line)[1]]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(own).strip()) for role, own in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn between a role tag and an end tag.

    A text's own ``<|`` get a further bar, so that no text can pass for a tag;
    taking one bar away restores it.
    """
    return "".join("<|{}|>\n{}\n<|end|>\n".format(role, text.replace("<|", "<||")) for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """``transcripts`` with ``roles`` (one per turn) and ``chat``, the canonical text.

    ``transcripts`` has ``text``. Null and blank transcripts have no turns and
    an empty chat. Columns that already have these names are replaced.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [parse_transcript(t.as_py(), shared.value) for t in batch.column("text")]
        return [pa.array([[role for role, _ in turns] for turns in found], pa.list_(pa.string())),
                pa.array([render(turns) for turns in found], pa.string())]

    return append_columns(transcripts, "roles array<string>, chat string", compute)
