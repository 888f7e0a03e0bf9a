"""Chat template compiler: parses source to an AST, folds constants and compiles it to closures.

The language is a small subset of the usual chat template syntax::

    {{ value }}   {# comment #}   {% set name = value %}   {% for name in list %} {% endfor %}
    {% if test %} {% elif test %} {% else %} {% endif %}   {% generation %} {% endgeneration %}

A minus inside a tag delimiter strips the adjacent whitespace. Expressions are literals, lists,
names, ``a.key``, ``a[index]``, ``a if test else b``, the operators in ``_PRECEDENCE`` and
``a | filter``. Inside a loop, ``loop`` has ``index``, ``index0``, ``first``, ``last`` and ``length``.

Templates are sandboxed: dot access only looks up a key, only the listed filters can be called,
and loops only iterate over supplied lists. Template literals are trusted; anything that comes
from data is escaped exactly once on output, regardless of the filters applied to it.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from typing import Any, NoReturn

_STRING = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
_TAG = re.compile(
    rf"""\{{#-?.*?-?#\}}|\{{([{{%])-?((?:{_STRING}|[^"'])*?)-?([}}%])\}}""", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\d+|not\s+in\b|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-", "~"),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an operation the sandbox does not support."""


class TrustedText(str):
    """Text that is output without escaping."""


class _SegmentedText(str):
    """Text that keeps its trusted and untrusted ``pieces`` separate until output."""

    pieces: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class ListChunk:
    """A chunk of a list that is too long for one task.

    Rendering the chunks in order gives the same text as rendering the full list: a loop iterates
    over the ``own`` indices, the first chunk emits the text before that loop, and the last chunk
    emits the text after it. ``items`` also holds some items outside ``own`` for lookups. A template
    that needs other items, or loops over the list twice, fails rather than produce different text.
    """

    length: int
    own: range
    items: Mapping[int, Any]

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, index: int) -> Any:
        if index % self.length not in self.items:
            raise TemplateError(f"item {index} lies outside this part of a long list")
        return self.items[index % self.length]

    def _refuse(self, *_: Any) -> NoReturn:
        raise TemplateError(
            "the template needs the whole of a list that is rendered in parts"
        )

    __iter__ = __repr__ = __eq__ = __add__ = _refuse


@dataclass(frozen=True)
class Node:
    """An AST node with a ``kind``, a constant or name in ``value``, and children in ``parts``."""

    kind: str
    value: Any = None
    parts: tuple[Node, ...] = ()


@dataclass
class RenderedText:
    """Rendered text and the ``(start, end)`` character offsets of its generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)
    is_muted: bool = False
    """Whether output is suppressed because it belongs to another :class:`ListChunk`."""

    has_looped: bool = False

    def text(self) -> str:
        return "".join(self.pieces)


Closure = Callable[[dict[str, Any], RenderedText], Any]


class Template:
    """A compiled template. ``constants`` are trusted values inlined at compile time."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        escape: Callable[[str], str] = str,
    ):
        trusted_constants = {
            name: TrustedText(value) if isinstance(value, str) else value
            for name, value in (constants or {}).items()
        }
        functions = _sandbox_functions(escape)
        self.tree = _fold(parse(source), trusted_constants | _LITERALS, functions)
        self._run = _compile_node(self.tree, functions)

    def render(self, **values: Any) -> RenderedText:
        """Render the template. Undefined names and keys are ``none``, which renders as empty."""
        chunks = [value for value in values.values() if isinstance(value, ListChunk)]
        out = RenderedText(is_muted=any(chunk.own.start for chunk in chunks))
        self._run(values, out)
        return out


def parse(source: str) -> Node:
    """Parse a template into an AST."""
    return _block(_lex(source), closers=())[0]


class _Tag:
    """Recursive descent parser that consumes the tokens of a single tag."""

    def __init__(self, source: str):
        self._source = source.strip()
        self._tokens = [
            "not in" if token.split() == ["not", "in"] else token
            for token in reversed(_TOKEN.findall(source))
        ]

    def take(self, *expected: str) -> str | None:
        return (
            self._tokens.pop()
            if self._tokens and self._tokens[-1] in expected
            else None
        )

    def expect(self, expected: str) -> None:
        if not self.take(expected):
            raise self.error(f"expected {expected!r}")

    def name(self) -> str:
        if not self._tokens or not self._tokens[-1].isidentifier():
            raise self.error("expected a name")
        return self._tokens.pop()

    def finish(self) -> None:
        if self._tokens:
            raise self.error(f"unexpected {self._tokens[-1]!r}")

    def last_value(self) -> Node:
        value = self._value()
        self.finish()
        return value

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._source!r}")

    def _value(self) -> Node:
        value = self._operation(0)
        if not self.take("if"):
            return value
        condition = self._operation(0)
        return Node(
            "if",
            parts=(condition, value, self._value() if self.take("else") else _NONE),
        )

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._suffixed(self._atom())
        if _PRECEDENCE[level] == ("not",):
            if self.take("not"):
                return Node("call", "not", (self._operation(level),))
            return self._operation(level + 1)
        left = self._operation(level + 1)
        while symbol := self.take(*_PRECEDENCE[level]):
            operands = left, self._operation(level + 1)
            left = (
                Node(symbol, parts=operands)
                if level < 2
                else Node("call", symbol, operands)
            )
        return left

    def _suffixed(self, value: Node) -> Node:
        while suffix := self.take(".", "[", "|"):
            if suffix == ".":
                value = Node("call", "[]", (value, Node("constant", self.name())))
            elif suffix == "|":
                value = Node("call", f"|{self.name()}", (value,))
            else:
                value = Node("call", "[]", (value, self._value()))
                self.expect("]")
        return value

    def _atom(self) -> Node:
        if self.take("("):
            value = self._value()
            self.expect(")")
            return value
        if self.take("["):
            items = []
            while not self.take("]"):
                if items:
                    self.expect(",")
                items.append(self._value())
            return Node("call", "list", tuple(items))
        if self.take("-"):
            return Node(
                "call", "-", (Node("constant", 0), self._suffixed(self._atom()))
            )
        if self._tokens and re.fullmatch(_STRING, self._tokens[-1], re.DOTALL):
            literal = self._tokens.pop().replace("\n", r"\n")
            return Node("constant", TrustedText(ast.literal_eval(literal)))
        if self._tokens and self._tokens[-1].isdecimal():
            return Node("constant", int(self._tokens.pop()))
        return Node("name", self.name())


_NONE = Node("constant")


def _lex(source: str) -> Iterator[Node | _Tag]:
    """Yield parsed nodes for text and ``{{ }}`` expressions, and unparsed tags for statements."""
    position, strip_leading = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if strip_leading else text
        text = text.rstrip() if tag and tag[0][2] == "-" else text
        yield Node("write", parts=(Node("constant", TrustedText(text)),))
        if tag:
            position = tag.end()
            strip_leading = tag[0][-3] == "-"
            if tag.group(1, 3) == ("{", "}"):
                yield Node("write", parts=(_Tag(tag[2]).last_value(),))
            elif tag.group(1, 3) == ("%", "%"):
                yield _Tag(tag[2])
            elif tag[1]:
                raise TemplateError(f"the brackets of {tag[0]!r} do not match")


def _block(
    items: Iterator[Node | _Tag], closers: tuple[str, ...]
) -> tuple[Node, str, _Tag]:
    """Parse up to one of ``closers``; return the block, the closer and the rest of its tag."""
    statements = []
    for item in items:
        if isinstance(item, Node):
            statements.append(item)
        elif closer := item.take(*closers):
            if closer != "elif":
                item.finish()
            return Node("block", parts=tuple(statements)), closer, item
        else:
            statements.append(_statement(item, items))
    if closers:
        raise TemplateError(f"{closers[-1]} is missing")
    return Node("block", parts=tuple(statements)), "", _Tag("")


def _statement(tag: _Tag, items: Iterator[Node | _Tag]) -> Node:
    match tag.name():
        case "if":
            return _parse_if(tag, items)
        case "for":
            name = tag.name()
            tag.expect("in")
            return Node("for", name, (tag.last_value(), _block(items, ("endfor",))[0]))
        case "set":
            name = tag.name()
            tag.expect("=")
            return Node("set", name, (tag.last_value(),))
        case "generation":
            tag.finish()
            return Node("generation", parts=(_block(items, ("endgeneration",))[0],))
    raise tag.error("unknown statement")


def _parse_if(tag: _Tag, items: Iterator[Node | _Tag]) -> Node:
    condition = tag.last_value()
    body, closer, closing_tag = _block(items, ("elif", "else", "endif"))
    if closer == "elif":
        return Node("if", parts=(condition, body, _parse_if(closing_tag, items)))
    else_body = _block(items, ("endif",))[0] if closer == "else" else Node("block")
    return Node("if", parts=(condition, body, else_body))


def _to_pieces(value: Any) -> tuple[str, ...]:
    if isinstance(value, _SegmentedText):
        return value.pieces
    return () if value is None else (value if isinstance(value, str) else str(value),)


def _join(*values: Any) -> _SegmentedText:
    pieces = tuple(piece for value in values for piece in _to_pieces(value) if piece)
    joined = _SegmentedText("".join(pieces))
    joined.pieces = pieces
    return joined


def _change_case(
    first: Callable[[str], str], others: Callable[[str], str], value: Any
) -> _SegmentedText:
    pieces = enumerate(_join(value).pieces)
    return _join(
        *(type(piece)((others if index else first)(piece)) for index, piece in pieces)
    )


def _trim(value: Any) -> _SegmentedText:
    text, trimmed_pieces = _join(value), []
    start = len(text) - len(text.lstrip())
    end = len(text.rstrip())
    for piece in text.pieces:
        trimmed_pieces.append(type(piece)(piece[max(start, 0) : max(end, 0)]))
        start, end = start - len(piece), end - len(piece)
    return _join(*trimmed_pieces)


def _sandbox_functions(escape: Callable[[str], str]) -> dict[str, Callable[..., Any]]:
    """Return the allowlist of operations and filters available to templates."""

    def render_value(value: Any) -> str:
        runs = groupby(_to_pieces(value), lambda piece: isinstance(piece, TrustedText))
        return "".join(
            (str if is_trusted else escape)("".join(run)) for is_trusted, run in runs
        )

    def add(left: Any, right: Any) -> Any:
        is_text = isinstance(left, str) or isinstance(right, str)
        return _join(left, right) if is_text else left + right

    def get_item(container: Any, key: Any) -> Any:
        if isinstance(container, list | str | ListChunk) and isinstance(key, int):
            return container[key] if -len(container) <= key < len(container) else None
        return container.get(key) if isinstance(container, dict) else None

    return {
        "write": render_value,
        "[]": get_item,
        "list": lambda *items: list(items),
        "~": _join,
        "+": add,
        "-": operator.sub,
        "%": lambda left, right: operator.index(left) % right,
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda value, container: value in (container or ()),
        "not in": lambda value, container: value not in (container or ()),
        "not": operator.not_,
        "|length": lambda value: len(value or ()),
        "|trim": _trim,
        "|lower": partial(_change_case, str.lower, str.lower),
        "|upper": partial(_change_case, str.upper, str.upper),
        "|capitalize": partial(_change_case, str.capitalize, str.lower),
    }


def _fold(
    node: Node, constants: Mapping[str, Any], functions: Mapping[str, Callable]
) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text nodes."""
    children = tuple(_fold(child, constants, functions) for child in node.parts)
    is_constant = [child.kind == "constant" for child in children]
    match node.kind:
        case "name" if node.value in constants:
            return Node("constant", constants[node.value])
        case "for" | "set" if node.value in constants:
            raise TemplateError(f"{node.value} is a constant")
        case "call" if node.value not in functions:
            raise TemplateError(f"there is no filter {node.value[1:]!r}")
        case "call" if all(is_constant):
            return Node(
                "constant", functions[node.value](*(child.value for child in children))
            )
        case "write" if is_constant[0]:
            return Node("text", functions["write"](children[0].value))
        case "if" if is_constant[0]:
            return children[1] if children[0].value else children[2]
        case "and" | "or" if is_constant[0]:
            return children[bool(children[0].value) == (node.kind == "and")]
        case "block":
            return Node("block", parts=_merge_statements(children))
    return Node(node.kind, node.value, children)


def _merge_statements(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    merged: list[Node] = []
    for statement in statements:
        for node in statement.parts if statement.kind == "block" else [statement]:
            if node.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", merged[-1].value + node.value)
            elif node != Node("text", ""):
                merged.append(node)
    return tuple(merged)


def _compile_node(node: Node, functions: Mapping[str, Callable]) -> Closure:
    """Recursively compile a node to a closure, so rendering never traverses the AST."""
    value = node.value
    children = [_compile_node(child, functions) for child in node.parts]
    function = functions[value if node.kind == "call" else "write"]

    def write(scope: dict[str, Any], out: RenderedText) -> None:
        if not out.is_muted:
            out.pieces.append(function(children[0](scope, out)) if children else value)
            out.length += len(out.pieces[-1])

    def render_block(scope: dict[str, Any], out: RenderedText) -> None:
        for child in children:
            child(scope, out)

    def render_loop(scope: dict[str, Any], out: RenderedText) -> None:
        items = children[0](scope, out) or ()
        is_chunk = isinstance(items, ListChunk)
        if is_chunk:
            if out.has_looped:
                raise TemplateError(
                    "a list that is rendered in parts can be looped over only once"
                )
            out.has_looped, out.is_muted = True, False
        indexed_items = (
            ((index, items[index]) for index in items.own)
            if is_chunk
            else enumerate(items)
        )
        for index, item in indexed_items:
            loop_context = {"index": index + 1, "index0": index, "length": len(items)}
            loop_context |= {"first": index == 0, "last": index + 1 == len(items)}
            children[1](scope | {"loop": loop_context, value: item}, out)
        if is_chunk:
            out.is_muted = items.own.stop < len(items)

    def render_generation(scope: dict[str, Any], out: RenderedText) -> None:
        start = out.length
        n_previous_spans = len(out.generated)
        was_muted = out.is_muted
        children[0](scope, out)
        if not was_muted or out.length > start:
            out.generated[n_previous_spans:] = [(start, out.length)]

    return {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope.get(value),
        "call": lambda scope, out: function(*[child(scope, out) for child in children]),
        "if": lambda scope, out: children[1 if children[0](scope, out) else 2](
            scope, out
        ),
        "and": lambda scope, out: children[0](scope, out) and children[1](scope, out),
        "or": lambda scope, out: children[0](scope, out) or children[1](scope, out),
        "set": lambda scope, out: scope.update({value: children[0](scope, out)}),
        "text": write,
        "write": write,
        "block": render_block,
        "for": render_loop,
        "generation": render_generation,
    }[node.kind]
