"""Chat formatting by compiled templates.

A template is text with `{{ expression }}` and these tags:

    {% for message in messages %} ... {% endfor %}
    {% if c %} ... {% elif c %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      text that a model learns to write

Expressions know strings, numbers, `message.role`, `message.text`, `loop.index`
(from 0), `loop.first`, `loop.last`, `==`, `!=`, `and`, `or`, `not`, `+`,
brackets, and the filters `escape`, `name`, `upper`, `lower` and `trim`. Nothing
else can be named, so a template cannot reach Python.

A template is parsed into a tree, constant parts are computed once, and the rest
becomes Python functions. Rendering is a stream: each message gives a piece of
text with the spans to learn, so a conversation of any length needs the memory of
one message. The pieces in order are the formatted conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHATML = ("{% for message in messages %}<|im_start|>{{ message.role | name }}\n"
          "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
          "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")


def escape(text: str) -> str:
    """Keep control strings out of a text: every `<`, backslashes, `|` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_name(text: str) -> str:
    """Like `escape`, and without line breaks."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "name": escape_name, "upper": str.upper, "lower": str.lower, "trim": str.strip}
FIELDS = {"message": ("role", "text"), "loop": ("index", "first", "last")}
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*(?:\.\w+)?)|(==|!=|[()|+]))""")


class TemplateError(ValueError):
    """The template has a tag, name or expression that the language lacks."""


class _Expression:
    """Recursive descent over one expression; results are ("const", value) or ("call", function)."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()

    def parse(self) -> tuple:
        out = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return out

    def take(self, *words: str) -> str | None:
        return self.tokens.pop(0)[1] if self.tokens and self.tokens[0][0] != 1 and self.tokens[0][1] in words else None

    def either(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = _apply(lambda a, b: a or b, left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.take("and"):
            left = _apply(lambda a, b: a and b, left, self.negated())
        return left

    def negated(self) -> tuple:
        return _apply(lambda a: not a, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        left = self.added()
        if sign := self.take("==", "!="):
            return _apply((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), left, self.added())
        return left

    def added(self) -> tuple:
        left = self.filtered()
        while self.take("+"):
            left = _apply(lambda a, b: a + b, left, self.filtered())
        return left

    def filtered(self) -> tuple:
        value = self.atom()
        while self.take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = _apply(lambda a, f=FILTERS[name]: f(str(a)), value)
        return value

    def atom(self) -> tuple:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return value
        kind, text = self.tokens.pop(0) if self.tokens else (0, "nothing")
        if kind == 1:
            return "const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1])
        if kind == 2:
            return "const", int(text)
        owner, _, field = text.partition(".")
        if kind == 3 and field in FIELDS.get(owner, ()):
            return "call", lambda scope, key=f"{owner}.{field}": scope[key]
        raise TemplateError(f"unknown name {text!r}")


def _apply(f: Callable, *parts: tuple) -> tuple:
    """Compute now if all parts are constant, else later."""
    if all(kind == "const" for kind, _ in parts):
        return "const", f(*(value for _, value in parts))
    calls = [value if kind == "call" else (lambda scope, v=value: v) for kind, value in parts]
    return "call", lambda scope: f(*(c(scope) for c in calls))


Emit = Callable[[dict, "Output"], None]


class Output:
    """Text written so far, with the spans between generation markers."""

    def __init__(self):
        self.parts, self.size, self.spans, self.opened = [], 0, [], None

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)

    def take(self) -> tuple[str, list[tuple[int, int]]]:
        out = "".join(self.parts), self.spans
        self.parts, self.size, self.spans = [], 0, []
        return out


class Template:
    """A compiled template."""

    def __init__(self, source: str):
        self._tags = [t for t in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S) if t]
        self._looped = False
        self._before = self._block(("for message in messages",))
        self._each = self._block(("endfor",), inside=True)
        self._after = self._block((None,))

    def _next_tag(self) -> str | None:
        return self._tags[0][2:-2].strip() if self._tags and self._tags[0].startswith("{%") else None

    def _block(self, ends: tuple, inside: bool = False) -> Emit:
        """Compile up to one of the tags `ends`, which is taken."""
        steps: list[tuple[str, object]] = []

        def text(value: str) -> None:
            if steps and steps[-1][0] == "text":
                value = steps.pop()[1] + value
            steps.append(("text", value))

        while self._tags:
            tag = self._next_tag()
            if tag is None:
                raw = self._tags.pop(0)
                if not raw.startswith("{{"):
                    text(raw)
                    continue
                kind, value = _Expression(raw[2:-2]).parse()
                text(str(value)) if kind == "const" else steps.append(("value", value))
            elif tag.split()[0] in {e.split()[0] for e in ends if e}:
                self.ended = tag
                self._tags.pop(0)
                return _joined(steps)
            elif tag.startswith("if "):
                steps.append(("emit", self._choice(inside)))
            elif tag == "generation":
                self._tags.pop(0)
                steps.append(("emit", _marked(self._block(("endgeneration",), inside))))
            else:
                raise TemplateError(f"unexpected tag {tag!r}")
        if None not in ends:
            raise TemplateError(f"missing {ends[0]!r}")
        return _joined(steps)

    def _choice(self, inside: bool) -> Emit:
        branches, tag = [], self._tags.pop(0)[2:-2].strip()
        while tag != "endif":
            test = ("const", True) if tag == "else" else _Expression(tag.split(None, 1)[1]).parse()
            branches.append((test, self._block(("endif",) if tag == "else" else ("elif", "else", "endif"), inside)))
            tag = self.ended
        branches = [b for b in branches if b[0][0] == "call" or b[0][1]]  # a constant false is never taken

        def emit(scope: dict, out: Output) -> None:
            for (kind, test), body in branches:
                if kind == "const" or test(scope):
                    return body(scope, out)
        return emit

    def pieces(self, messages: Iterable[tuple[str, str]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """For each (role, text): a piece of output and the spans in it that a model learns to write."""
        out, messages, index = Output(), iter(messages), 0
        self._before({}, out)
        now = next(messages, None)
        while now is not None:
            after = next(messages, None)
            self._each({"message.role": now[0], "message.text": now[1], "loop.index": index, "loop.first": not index,
                        "loop.last": after is None}, out)
            if after is None:
                self._after({}, out)
            yield out.take()
            now, index = after, index + 1
        if not index:
            self._after({}, out)
            yield out.take()


def _joined(steps: list[tuple[str, object]]) -> Emit:
    def emit(scope: dict, out: Output) -> None:
        for kind, step in steps:
            if kind == "text":
                out.write(step)
            elif kind == "value":
                out.write(str(step(scope)))
            else:
                step(scope, out)
    return emit


def _marked(body: Emit) -> Emit:
    def emit(scope: dict, out: Output) -> None:
        start = out.size
        body(scope, out)
        out.spans.append((start, out.size))
    return emit


PIECES = "conv_id long, piece long, formatted string, learned array<struct<start:int,end:int>>"
_ARROW = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("formatted", pa.string()),
                    ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _groups(rows: Iterator[dict]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Runs of rows with the same conv_id, without holding a run in memory."""
    held = next(rows, None)
    while held is not None:
        key, ended = held["conv_id"], []

        def run(first=held, key=key, ended=ended):
            yield first
            for row in rows:
                if row["conv_id"] != key:
                    ended.append(row)
                    return
                yield row
        group = run()
        yield key, group
        for _ in group:  # whatever the caller left
            pass
        held = ended[0] if ended else None


def format_conversations(turns: DataFrame, template: str = CHATML) -> DataFrame:
    """Render conversations given as rows conv_id, turn, role, text; see PIECES.

    Turns are taken by `turn`, NULL first; equal turns by role and text. A NULL role or
    text is empty, and rows without a conv_id form one conversation. `learned` are the
    spans of the piece (code points) under generation markers. Pieces of a conversation
    lie in one partition, in order.
    """
    Template(template)  # a faulty template fails here, not in a task
    empty = F.lit("")
    rows = (turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template)
        made = ({"conv_id": key, "piece": i, "formatted": text, "learned": [{"start": s, "end": e} for s, e in spans]}
                for key, group in _groups(_rows(batches))
                for i, (text, spans) in enumerate(compiled.pieces((r["role"], r["text"]) for r in group)))
        yield from _batched(made, _ARROW)

    return rows.mapInArrow(render, PIECES)


def _batched(rows: Iterator[dict], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


_READ = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                   ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Read conversations back from the output of `format_conversations` with CHATML.

    `pieces` must be that function's result as it is: this reads it in the same
    partitions and order. Turns are parsed from the formatted text alone.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(key: int | None, group: Iterator[dict]) -> dict:
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = learned = size = 0
            for row in group:
                text = row["formatted"]
                found = [(unescape_name(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]
                turns.update("".join(chain.from_iterable((r, "\n", t, "\n") for r, t in found)).encode())
                taught = "".join(unescape(text[s["start"]:s["end"]]) for s in row["learned"])
                loss.update(taught.encode())
                n, learned, size = n + len(found), learned + len(taught), size + len(text)
            return {"conv_id": key, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": size}
        yield from _batched((digest(key, group) for key, group in _groups(_rows(batches))), _READ)

    return pieces.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
