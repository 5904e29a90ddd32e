"""Chat formatting with a compiled template language.

The language has text, ``{{ expression }}``, ``for``, ``if``/``else`` and
``generation`` blocks. Expressions are string literals, names with fields,
``==``, ``!=``, ``+``, ``and``, ``or``, ``not`` and ``|filter``. A template can
reach only the values it is given: nothing is looked up on Python objects.
It is parsed into a tree of tuples, constant parts are folded, and the tree
becomes closures that emit the text piece by piece.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import table

#: Strings that chat templates give a meaning; texts must not contain them as such.
CONTROLS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
START, END = "<|im_start|>", "<|im_end|>"

TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' + (message.role|line|escape) + '\n' }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text|escape }}{% endgeneration %}"
    "{% else %}{{ message.text|escape }}{% endif %}"
    "{{ '<|im_end|>' + '\n' }}"
    "{% endfor %}"
)

_CONTROL = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string; those with backslashes get one more."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _CONTROL.sub(lambda m: m[0][1:], text)


def one_line(text: str) -> str:
    """Write line feeds as ``\\n`` and backslashes doubled."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    """Undo ``one_line``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "line": one_line, "trim": str.strip}

Emit = Callable[[str, bool], None]


class TemplateError(ValueError):
    """The template has a syntax that the language lacks."""


# Expressions: recursive descent over tokens, lowest precedence first.
_TOKEN = re.compile(r"\s*(?:('(?:[^'])*'|\"(?:[^\"])*\")|([A-Za-z_]\w*(?:\.\w+)*)|(==|!=|[+|()]))")


def _tokens(source: str) -> list[str]:
    found, at = [], 0
    while source[at:].strip():
        if not (m := _TOKEN.match(source, at)):
            raise TemplateError(f"can't read {source[at:]!r}")
        found.append(m[0].lstrip())
        at = m.end()
    return [*found, ""]


def _binary(tokens: list[str], signs: tuple[str, ...], inner: Callable) -> tuple:
    left = inner(tokens)
    while tokens[0] in signs:
        left = _fold((tokens.pop(0), left, inner(tokens)))
    return left


def _expression(tokens: list[str]) -> tuple:
    return _binary(tokens, ("or",), lambda t: _binary(t, ("and",), _negation))


def _negation(tokens: list[str]) -> tuple:
    if tokens[0] == "not":
        tokens.pop(0)
        return _fold(("not", _negation(tokens)))
    return _binary(tokens, ("==", "!="), lambda t: _binary(t, ("+",), _filtered))


def _filtered(tokens: list[str]) -> tuple:
    token = tokens.pop(0)
    if token == "(":
        value = _expression(tokens)
        if tokens.pop(0) != ")":
            raise TemplateError("a bracket isn't closed")
    elif token[:1] in ("'", '"') and token:
        value = ("const", token[1:-1])
    elif re.match(r"[A-Za-z_]", token):
        value = ("name", *token.split("."))
    else:
        raise TemplateError(f"a value is missing before {token!r}")
    while tokens[0] == "|":
        tokens.pop(0)
        if (name := tokens.pop(0)) not in FILTERS:
            raise TemplateError(f"no filter {name!r}")
        value = _fold(("filter", value, ("const", name)))
    return value


def _fold(node: tuple) -> tuple:
    """A node whose parts are all constant becomes a constant."""
    return ("const", _value(node)({})) if all(part[0] == "const" for part in node[1:]) else node


def _value(node: tuple) -> Callable[[dict], object]:
    """The closure that evaluates an expression."""
    kind = node[0]
    if kind == "const":
        constant = node[1]
        return lambda env: constant
    if kind == "name":
        first, *fields = node[1:]

        def look_up(env: dict) -> object:
            value = env[first]
            for field in fields:
                value = value[field]
            return value

        return look_up
    parts = [_value(part) for part in node[1:]]
    if kind == "filter":
        change, inner = FILTERS[node[2][1]], parts[0]
        return lambda env: change(inner(env))
    if kind == "not":
        return lambda env: not parts[0](env)
    a, b = parts
    return {
        "==": lambda env: a(env) == b(env),
        "!=": lambda env: a(env) != b(env),
        "+": lambda env: a(env) + b(env),
        "and": lambda env: a(env) and b(env),
        "or": lambda env: a(env) or b(env),
    }[kind]


# Statements
def _block(parts: list[str], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Parse up to one of the tags ``ends``; return the nodes and that tag."""
    nodes: list[tuple] = []

    def text(value: tuple) -> None:
        if value[0] == "const" and nodes and nodes[-1][0] == "out" and nodes[-1][1][0] == "const":
            nodes[-1] = ("out", ("const", nodes[-1][1][1] + value[1]))
        elif value != ("const", ""):
            nodes.append(("out", value))

    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            tokens = _tokens(part[2:-2])
            text(_expression(tokens))
            if tokens != [""]:
                raise TemplateError(f"too much in {part!r}")
        elif part.startswith("{%"):
            tag = part[2:-2].strip()
            if tag in ends:
                return nodes, tag
            if m := re.fullmatch(r"for (\w+) in ([\w.]+)", tag):
                nodes.append(("for", m[1], ("name", *m[2].split(".")), _block(parts, ("endfor",))[0]))
            elif tag.startswith("if "):
                test = _expression(_tokens(tag[3:]))
                yes, end = _block(parts, ("else", "endif"))
                no = _block(parts, ("endif",))[0] if end == "else" else []
                if test[0] == "const":
                    nodes += yes if test[1] else no
                else:
                    nodes.append(("if", test, yes, no))
            elif tag == "generation":
                nodes.append(("generation", _block(parts, ("endgeneration",))[0]))
            else:
                raise TemplateError(f"unknown tag {tag!r}")
        else:
            text(("const", part))
    if ends:
        raise TemplateError(f"{ends[-1]} is missing")
    return nodes, ""


def _run(nodes: list[tuple], trained: bool = False) -> Callable[[dict, Emit], None]:
    """The closure that renders ``nodes``."""
    steps: list[Callable[[dict, Emit], None]] = []
    for node in nodes:
        if node[0] == "out":
            steps.append(lambda env, emit, value=_value(node[1]): emit(value(env), trained))
        elif node[0] == "generation":
            steps.append(_run(node[1], True))
        elif node[0] == "if":
            steps.append(lambda env, emit, test=_value(node[1]), yes=_run(node[2], trained), no=_run(node[3], trained): (yes if test(env) else no)(env, emit))
        else:

            def loop(env: dict, emit: Emit, name=node[1], values=_value(node[2]), body=_run(node[3], trained)) -> None:
                for value in values(env):
                    body(env | {name: value}, emit)

            steps.append(loop)

    def run(env: dict, emit: Emit) -> None:
        for step in steps:
            step(env, emit)

    return run


def compile_template(source: str) -> Callable[[dict, Emit], None]:
    """Compile a template into ``render(values, emit)``.

    ``emit(text, trained)`` gets the pieces in order; ``trained`` marks those
    inside ``generation``. A loop takes any iterable, so a conversation of any
    length is rendered turn by turn.
    """
    return _run(_block([p for p in re.split(r"(\{%.*?%\}|\{\{.*?\}\})", source, flags=re.S) if p], ())[0])


class TurnReader:
    """Reads turns back from formatted text as it arrives and keeps digests of them."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.open: list[str] = []
        self.trained: list[str] = []

    def feed(self, text: str, trained: bool) -> None:
        self.formatted_chars += len(text)
        if trained:
            self.trained.append(text)
        self.open.append(text)
        if END in text:
            turn = "".join(self.open)
            end = turn.index(END)
            role, _, body = turn[turn.index(START) + len(START) : end].partition("\n")
            self.open = [turn[end + len(END) :]]
            self.turns.update(f"{many_lines(unescape(role))}\n{unescape(body)}\n".encode("utf-8", "replace"))
            learned = unescape("".join(self.trained))
            self.trained = []
            self.loss.update(learned.encode("utf-8", "replace"))
            self.loss_chars += len(learned)
            self.n_turns += 1


def in_turn_order(turns: DataFrame) -> DataFrame:
    """Bring each conversation's rows together in order of turn, then role and text.

    Ids travel as text, which keeps large ones exact beside null ones.
    """
    named = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id")
    return turns.select(named, "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _with_ids(formatted: DataFrame) -> DataFrame:
    return formatted.withColumn("conv_id", F.nullif("conv_id", F.lit("")).cast("bigint"))


def _conversations(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[int, Iterator[dict[str, str]]]]:
    """Each conversation's id and its messages, read as they are asked for; a null text or role is empty."""
    rows = (row for b in batches for row in zip(b["conv_id"].tolist(), b["role"].tolist(), b["text"].tolist()))
    filled = lambda x: x if isinstance(x, str) else ""
    for conv, turns in groupby(rows, key=lambda r: r[0]):
        yield conv, ({"role": filled(role), "text": filled(text)} for _, role, text in turns)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``trained``, the character ranges to learn from.

    Null texts and roles are empty; repeated rows are repeated turns. Rows
    without an id make up one conversation without an id. Other columns are
    left out. An empty table gives an empty result.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        for conv, messages in _conversations(batches):
            pieces, spans, at = [], [], [0]

            def emit(text: str, trained: bool) -> None:
                if trained and text:
                    spans.append({"start": at[0], "stop": at[0] + len(text)})
                pieces.append(text)
                at[0] += len(text)

            run({"messages": messages}, emit)
            yield pd.DataFrame({"conv_id": [conv], "formatted": ["".join(pieces)], "trained": [spans]})

    schema = "conv_id string, formatted string, trained array<struct<start:bigint,stop:bigint>>"
    return _with_ids(in_turn_order(turns).mapInPandas(render, schema))


def format_digests(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Format every conversation and read it back turn by turn; return digests of what was read.

    Only one turn is held at a time, so a conversation may have any length.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, rows = compile_template(template), []
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for conv, messages in _conversations(batches):
            reader = TurnReader()
            run({"messages": messages}, reader.feed)
            rows.append((conv, reader.n_turns, reader.turns.hexdigest(), reader.loss_chars, reader.loss.hexdigest(), reader.formatted_chars))
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    schema = "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return _with_ids(in_turn_order(turns).mapInPandas(render, schema))


#: A made-up conversation whose texts are control strings of another template.
PROBE = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]


def conversation_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations and the probe, and report what reads back."""
    turns = table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    probe = spark.createDataFrame(PROBE, "conv_id bigint, turn bigint, role string, text string")
    return format_digests(turns.unionByName(probe))
