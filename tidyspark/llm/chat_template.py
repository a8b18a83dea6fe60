"""Chat formatting: a small template language compiled to Python closures.

A template has text, ``{{ expression }}``, ``{% for x in expression %}``, ``{% if expression %}``
with ``{% else %}``, and ``{% generation %}`` around what a model should learn to write; each
block ends with its name after ``end``. Expressions are names, ``x.field``, strings, ``+``,
``==``, ``!=``, ``not``, ``and``, ``or`` and calls of the functions given to ``compile_template``.
Nothing else parses, so a template reaches no Python object but the values it is given.
Constant expressions are worked out once, when the template is compiled.
"""

from __future__ import annotations

import ast
import itertools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE = (
    "{% for m in messages %}{{ '<turn>' + escape(m.role) + '</role>' }}"
    "{% if m.role == 'assistant' %}{% generation %}{{ escape(m.text) }}{% endgeneration %}"
    "{% else %}{{ escape(m.text) }}{% endif %}{{ '</turn>' }}{% endfor %}")
TAGS = re.compile(r"\{\{(.*?)\}\}|\{%\s*(\w+)(.*?)%\}", re.DOTALL)
CONTROL = re.compile(r"\\|<(?=/?turn>|/role>)")
ESCAPED_OR_CONTROL = re.compile(r"\\.|<turn>|</role>|</turn>", re.DOTALL)
FORMATTED = "conv_id long, formatted string, loss array<struct<start:int,end:int>>"
LOSS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    """``text`` with a backslash before every backslash and control string."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class Output:
    """Rendered text so far, and the spans under generation markers."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.size = 0
        self.loss: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def constant(value) -> Callable:
    def get(names):
        return value
    get.constant = value
    return get


def fold(make: Callable, *parts: Callable) -> Callable:
    """A closure that applies ``make`` to the values of ``parts``: at once if all are constant."""
    if all(hasattr(p, "constant") for p in parts):
        return constant(make(*(p.constant for p in parts)))
    return lambda names: make(*(p(names) for p in parts))


def expression(node: ast.AST, functions: dict[str, Callable]) -> Callable:
    match node:
        case ast.Expression(body=body):
            return expression(body, functions)
        case ast.Constant(value=str() | int() | bool()):
            return constant(node.value)
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=value, attr=field):
            owner = expression(value, functions)
            return lambda names: owner(names)[field]  # fields of a record, never attributes of an object
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return fold(lambda a, b: a + b, expression(left, functions), expression(right, functions))
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
            same = isinstance(op, ast.Eq)
            return fold(lambda a, b: (a == b) == same, expression(left, functions), expression(right, functions))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return fold(lambda a: not a, expression(operand, functions))
        case ast.BoolOp(op=op, values=values):
            return fold(lambda *v: all(v) if isinstance(op, ast.And) else any(v),
                        *(expression(v, functions) for v in values))
        case ast.Call(func=ast.Name(id=name), args=args, keywords=[]) if name in functions:
            return fold(functions[name], *(expression(a, functions) for a in args))
    raise ValueError(f"not allowed in a template: {ast.dump(node)[:80]}")


def compile_template(template: str, functions: dict[str, Callable] | None = None) -> Callable:
    """A function that renders the template: it takes the names' values and returns ``Output``."""
    parts: list[tuple[str, str]] = []  # tag name and its text; "" for plain text
    at = 0
    for m in TAGS.finditer(template):
        parts += [("", template[at:m.start()]), ("=", m[1]) if m[1] is not None else (m[2], m[3].strip())]
        at = m.end()
    stream = iter([*parts, ("", template[at:])])

    def parse(source: str) -> Callable:
        return expression(ast.parse(source.strip(), mode="eval"), functions or {})

    def block(*ends: str) -> tuple[Callable, str]:
        """The steps up to one of the tags ``ends``, and which it was."""
        steps: list[Callable] = []
        for tag, source in stream:
            if tag in ends:
                return sequence(steps), tag
            if tag == "":
                steps += [write(constant(source))] if source else []
            elif tag == "=":
                steps.append(write(parse(source)))
            elif tag == "for":
                name, _, values = source.partition(" in ")
                steps.append(loop(name.strip(), parse(values), block("endfor")[0]))
            elif tag == "if":
                test = parse(source)
                yes, end = block("else", "endif")
                no = block("endif")[0] if end == "else" else sequence([])
                steps.append(choice(test, yes, no))
            elif tag == "generation":
                steps.append(marked(block("endgeneration")[0]))
            else:
                raise ValueError(f"unexpected tag {tag!r}")
        if "" not in ends and ends:
            raise ValueError(f"missing tag {ends[-1]!r}")
        return sequence(steps), ""

    render = block()[0]

    def run(**names) -> Output:
        out = Output()
        render(names, out)
        return out
    return run


def write(value: Callable) -> Callable:
    return lambda names, out: out.write(value(names))


def sequence(steps: list[Callable]) -> Callable:
    def run(names, out):
        for step in steps:
            step(names, out)
    return run


def loop(name: str, values: Callable, body: Callable) -> Callable:
    def run(names, out):
        for value in values(names):
            body({**names, name: value}, out)
    return run


def choice(test: Callable, yes: Callable, no: Callable) -> Callable:
    if hasattr(test, "constant"):
        return yes if test.constant else no
    return lambda names, out: (yes if test(names) else no)(names, out)


def marked(body: Callable) -> Callable:
    def run(names, out):
        start = out.size
        body(names, out)
        out.loss.append((start, out.size))
    return run


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` (spans in code points) of every conversation.

    ``turns`` has a row for each turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns go by
    number, null first, and equal numbers by role and text; repeated rows are turns of their
    own. Null roles and texts are empty, and rows without ``conv_id`` make one conversation.
    Tasks read turns in order, so memory holds one formatted conversation and a batch of rows.
    """
    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
            out = render(messages=({"role": role or "", "text": text or ""} for _, role, text in own))
            loss = [{"start": a, "end": b} for a, b in out.loss]
            yield pa.record_batch([pa.array([conv_id], pa.int64()), pa.array(["".join(out.pieces)], pa.string()),
                                   pa.array([loss], LOSS_TYPE)], ["conv_id", "formatted", "loss"])

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(conversations, FORMATTED))


def read_turns(formatted: str) -> list[dict[str, str]]:
    """The turns of a conversation formatted by ``TEMPLATE``."""
    turns, at = [], 0
    for m in ESCAPED_OR_CONTROL.finditer(formatted):
        if m[0] == "</role>":
            turns.append({"role": unescape(formatted[at:m.start()])})
        elif m[0] == "</turn>":
            turns[-1]["text"] = unescape(formatted[at:m.start()])
        elif m[0] != "<turn>":
            continue
        at = m.end()
    return turns


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` and ``loss_text``, the unescaped text under the loss mask, read
    back from the output of ``format_conversations``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, losses = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            yield pa.record_batch([
                batch.column(0), pa.array([read_turns(t) for t in texts], TURNS_TYPE),
                pa.array(["".join(unescape(t[s["start"]:s["end"]]) for s in loss) for t, loss in zip(texts, losses)],
                         pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["conv_id", "turns", "loss_text", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and returns, read back from the result, digests of their turns
    and of the text to learn, which show that nothing was lost or added."""
    back = read_conversations(format_conversations(turns))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
