"""Conversations as training text, by templates that are compiled to Python closures.

A template is text with ``{{ value }}``, ``{% for name in messages %}``,
``{% if value %}``/``{% else %}`` and ``{% generation %}`` blocks, each closed by
``{% end... %}``. Values are names, fields (``m.role``), quoted strings, ``==``,
``!=``, ``+``, ``and``, ``or``, ``not`` and the filters ``| text`` and ``| name``.
Nothing else can be reached from a template: no calls, no attributes of Python.
What stands in a generation block is marked as text to learn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TURNS = ("{% for m in messages %}<turn {{ m.role | name }}>\n{% if m.role == 'assistant' %}{% generation %}{{ m.text | text }}"
         "{% endgeneration %}{% else %}{{ m.text | text }}{% endif %}</turn>\n{% endfor %}")

_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(==|!=|[().+|])|([A-Za-z_]\w*))""")
# Possessive repeats remember no way back, so a long text takes no memory beside itself.
_TURN = re.compile(r"<turn ((?:[^\\>]++|\\.)*+)>\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def guard_text(text: str) -> str:
    """Break up turn marks inside a text with a backslash; ``unguard`` undoes it."""
    return text.replace("\\", "\\\\").replace("<turn ", "<\\turn ").replace("</turn>", "<\\/turn>")


def guard_name(name: str) -> str:
    return name.replace("\\", "\\\\").replace(">", "\\>")


def unguard(text: str) -> str:
    return "\\".join(part.replace("\\", "") for part in text.split("\\\\"))


FILTERS = {"text": guard_text, "name": guard_name}
Render = Callable[[dict, list, list], None]


class _Values:
    """Parses one expression to a tree of tuples; constant parts are folded while parsing."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise ValueError(f"cannot read {source[at:]!r} in a template")
            self.tokens.append(m.groups())
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and (self.tokens[self.at][1] or self.tokens[self.at][2]) in wanted:
            self.at += 1
            return wanted[0] if len(wanted) == 1 else self.tokens[self.at - 1][1] or self.tokens[self.at - 1][2]
        return None

    def whole(self) -> tuple:
        tree = self.either()
        if self.at < len(self.tokens):
            raise ValueError("unexpected end of a template value")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = _fold("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = _fold("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return _fold("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = _fold(sign, tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = _fold("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.single()
        while self.take("|"):
            tree = _fold(self.name(FILTERS), tree)
        return tree

    def name(self, known: dict | None = None) -> str:
        token = self.tokens[self.at][2] if self.at < len(self.tokens) else None
        if not token or known is not None and token not in known:
            raise ValueError(f"unknown name {token!r} in a template")
        self.at += 1
        return token

    def single(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise ValueError("a bracket is not closed in a template")
            return tree
        if self.at < len(self.tokens) and self.tokens[self.at][0]:
            self.at += 1
            return "constant", unguard(self.tokens[self.at - 1][0][1:-1])
        name = self.name()
        return ("field", name, self.name()) if self.take(".") else ("variable", name)


OPERATIONS = {
    "or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a,
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, **FILTERS,
}


def _fold(operation: str, *parts: tuple) -> tuple:
    if all(p[0] == "constant" for p in parts):
        return "constant", OPERATIONS[operation](*(p[1] for p in parts))
    return operation, *parts


def _value(tree: tuple) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "constant":
        return lambda names, value=tree[1]: value
    if kind == "variable":
        return lambda names, name=tree[1]: names[name]
    if kind == "field":
        return lambda names, name=tree[1], field=tree[2]: names[name][field]
    apply, parts = OPERATIONS[kind], [_value(t) for t in tree[1:]]
    if len(parts) == 1:
        return lambda names, part=parts[0]: apply(part(names))
    return lambda names, a=parts[0], b=parts[1]: apply(a(names), b(names))


def _nodes(parts: list[str], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """The syntax tree up to one of the closing tags; neighbouring constant texts become one."""
    nodes: list[tuple] = []

    def text(value: str) -> None:
        if nodes and nodes[-1][0] == "text":
            value = nodes.pop()[1] + value
        nodes.append(("text", value))

    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            tree = _Values(part[2:-2]).whole()
            text(str(tree[1])) if tree[0] == "constant" else nodes.append(("value", tree))
        elif part.startswith("{%"):
            words = part[2:-2].split(None, 1)
            tag, rest = words[0], words[1].strip() if len(words) > 1 else ""
            if tag in ends:
                return nodes, tag
            if tag == "for":
                name, _, source = (rest.split() + ["", "", ""])[:3]
                nodes.append(("for", name, source, _nodes(parts, ("endfor",))[0]))
            elif tag == "generation":
                nodes.append(("generation", _nodes(parts, ("endgeneration",))[0]))
            elif tag == "if":
                test = _Values(rest).whole()
                yes, end = _nodes(parts, ("else", "endif"))
                no = _nodes(parts, ("endif",))[0] if end == "else" else []
                if test[0] == "constant":
                    nodes.extend(yes if test[1] else no)
                else:
                    nodes.append(("if", test, yes, no))
            else:
                raise ValueError(f"unknown tag {tag!r} in a template")
        elif part:
            text(part)
    if ends:
        raise ValueError(f"{ends[-1]} is missing in a template")
    return nodes, ""


def _closure(nodes: list[tuple]) -> Render:
    """A function that appends to the pieces of output and notes generation blocks as ranges of pieces."""
    steps: list[Render] = []
    for kind, *rest in nodes:
        if kind == "text":
            steps.append(lambda names, out, marks, value=rest[0]: out.append(value))
        elif kind == "value":
            steps.append(lambda names, out, marks, value=_value(rest[0]): out.append(str(value(names))))
        elif kind == "if":
            def choose(names, out, marks, test=_value(rest[0]), yes=_closure(rest[1]), no=_closure(rest[2])):
                (yes if test(names) else no)(names, out, marks)
            steps.append(choose)
        elif kind == "for":
            def repeat(names, out, marks, name=rest[0], source=rest[1], body=_closure(rest[2])):
                for item in names[source]:
                    body({**names, name: item}, out, marks)
            steps.append(repeat)
        else:
            def learn(names, out, marks, body=_closure(rest[0])):
                start = len(out)
                body(names, out, marks)
                marks.append((start, len(out)))
            steps.append(learn)

    def run(names: dict, out: list, marks: list) -> None:
        for step in steps:
            step(names, out, marks)

    return run


def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages (``role``, ``text``) to the formatted text and the spans to learn, in code points."""
    run = _closure(_nodes(re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S), ())[0])

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out: list[str] = []
        marks: list[tuple[int, int]] = []
        run({"messages": messages}, out, marks)
        at = [0]
        for piece in out:
            at.append(at[-1] + len(piece))
        return "".join(out), [(at[a], at[b]) for a, b in marks]

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text that the template ``TURNS`` made."""
    return [(unguard(role), unguard(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(rows: DataFrame, template: str = TURNS) -> DataFrame:
    """``conv_id, formatted, learn`` for each conversation of ``rows (conv_id, turn, role, text)``.

    ``learn`` holds the spans of the generation blocks (start, end). Turns go in
    the order of ``turn``, then role and text; repeated rows stay. A null role or
    text is empty; rows without ``conv_id`` are one conversation. Conversations
    stream through sorted partitions, so a task holds one of them at a time.
    """
    compile_template(template)  # mistakes show before the job runs
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        done: list[tuple] = []
        size, last, messages = 0, None, []
        for batch in batches:
            ids = batch.column("conv_id")
            for conv, role, text in zip(ids.to_pylist(), batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                if messages and conv != last:
                    done.append((last, *render(messages)))
                    size, messages = size + len(done[-1][1]), []
                    if size > 1 << 22:
                        yield _formatted(done, ids.type)
                        size, done = 0, []
                last = conv
                messages.append({"role": role or "", "text": text or ""})
        if messages:
            done.append((last, *render(messages)))
            yield _formatted(done, ids.type)

    return (rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, formatted string, learn array<struct<start:long,end:long>>"))


def _formatted(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, texts, spans = zip(*done)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, id_type), pa.array(texts, pa.string()), pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span)],
        ["conv_id", "formatted", "learn"])


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, formatted_chars`` from the output of ``format_conversations`` by the template ``TURNS``.

    ``learned`` is the text of all spans to learn, as it was before formatting.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, spans = batch.column("formatted").to_pylist(), batch.column("learn").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"),
                 pa.array([[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts], turn),
                 pa.array(["".join(unguard(x[s["start"]:s["end"]]) for s in own) for x, own in zip(texts, spans)], pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())], ["conv_id", "turns", "learned", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")
