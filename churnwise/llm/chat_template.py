"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}`` and ``{% statement %}``. Statements are ``for``,
``if``/``elif``/``else`` and ``generation``, which marks what a model should learn to write.
Expressions have strings, whole numbers, names, items (``message.role``, ``parts[0]``), ``==``,
``!=``, ``+``, ``not``, ``and``, ``or``, and filters (``text | trim``). They can reach only the
values given to them and the filters listed here: there are no calls and no Python attributes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

Render = Callable[[dict, "Output"], None]

_PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"""\s*(?:(?P<number>\d+)|(?P<string>'[^']*'|"[^"]*")|(?P<name>\w+)|(?P<sign>==|!=|[+|.()\[\]]))""")

_OPERATORS = {
    "or": lambda x, y: x or y, "and": lambda x, y: x and y, "==": lambda x, y: x == y, "!=": lambda x, y: x != y,
    "+": lambda x, y: x + y,
}
_LEVELS = [("or",), ("and",), ("==", "!="), ("+",)]


class Output:
    """Rendered text, and where in it the generated parts begin and end, counted in characters."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _item(value: Any, key: Any) -> Any:
    if isinstance(value, dict):
        return value.get(key)
    return value[key] if isinstance(value, (list, str)) and isinstance(key, int) and key < len(value) else None


class _Expression:
    """Parses an expression to a tree of ("value", x), ("name", x) and ("apply", function, parts)."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        source = source.strip()
        while at < len(source):
            if not (found := _TOKENS.match(source, at)):
                raise ValueError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tree = self.level(0)
        if self.tokens:
            raise ValueError(f"unexpected {self.tokens[0][1]!r} in {source!r}")

    def next_is(self, *texts: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "string" and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def level(self, i: int) -> tuple:
        if i == len(_LEVELS):
            return self.filtered()
        if i == 2 and self.next_is("not"):
            return _apply(lambda x: not x, self.level(i))
        tree = self.level(i + 1)
        while sign := self.next_is(*_LEVELS[i]):
            tree = _apply(_OPERATORS[sign], tree, self.level(i + 1))
        return tree

    def filtered(self) -> tuple:
        tree = self.operand()
        while self.next_is("|"):
            name = self.tokens.pop(0)[1]
            if name not in self.filters:
                raise ValueError(f"no filter {name!r}")
            tree = _apply(self.filters[name], tree)
        return tree

    def operand(self) -> tuple:
        if not self.tokens:
            raise ValueError("an expression ends too early")
        if self.next_is("("):
            tree = self.level(0)
            self.expect(")")
        else:
            kind, text = self.tokens.pop(0)
            if kind == "sign":
                raise ValueError(f"unexpected {text!r}")
            tree = ("name", text) if kind == "name" else ("value", int(text) if kind == "number" else text[1:-1])
        while sign := self.next_is(".", "["):
            if sign == ".":
                tree = _apply(_item, tree, ("value", self.tokens.pop(0)[1]))
            else:
                tree = _apply(_item, tree, self.level(0))
                self.expect("]")
        return tree

    def expect(self, sign: str) -> None:
        if not self.next_is(sign):
            raise ValueError(f"{sign!r} is missing")


def _apply(function: Callable, *parts: tuple) -> tuple:
    """A tree that applies a function, or its result if all parts are constant."""
    if all(part[0] == "value" for part in parts):
        return ("value", function(*[part[1] for part in parts]))
    return ("apply", function, parts)


def _evaluator(tree: tuple) -> Callable[[dict], Any]:
    if tree[0] == "value":
        return lambda names, value=tree[1]: value
    if tree[0] == "name":
        return lambda names, name=tree[1]: names.get(name)
    function, parts = tree[1], [_evaluator(part) for part in tree[2]]
    return lambda names: function(*[part(names) for part in parts])


def compile_template(source: str, filters: dict[str, Callable]) -> Render:
    """A function that renders the template: it takes the names' values and an ``Output``."""
    pieces, at = [], 0
    for part in _PARTS.finditer(source):
        pieces.append(("text", source[at : part.start()]))
        pieces.append(("show", part[1]) if part[1] is not None else ("do", part[2].split(None, 1) or [""]))
        at = part.end()
    pieces.append(("text", source[at:]))
    body, end = _block(pieces, filters)
    if end:
        raise ValueError(f"unexpected {end[0]!r}")
    return body


def _block(pieces: list[tuple], filters: dict[str, Callable]) -> tuple[Render, list[str]]:
    """Compiles pieces up to a statement that ends the block; returns that statement too."""
    steps: list[Render | str] = []
    end: list[str] = []
    while pieces and not end:
        kind, content = pieces.pop(0)
        if kind == "do" and content[0] in ("for", "if", "generation"):
            steps.append({"for": _loop, "if": _choice, "generation": _generation}[content[0]](content, pieces, filters))
        elif kind == "do":
            end = content
        else:
            tree = ("value", content) if kind == "text" else _Expression(content, filters).tree
            if tree[0] != "value":
                steps.append(lambda names, out, value=_evaluator(tree): out.write(_text(value(names))))
            elif steps and isinstance(steps[-1], str):
                steps[-1] += _text(tree[1])
            elif tree[1] != "":
                steps.append(_text(tree[1]))
    steps = [(lambda names, out, text=step: out.write(text)) if isinstance(step, str) else step for step in steps]

    def render(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return render, end


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _closed(end: list[str], name: str) -> None:
    if end != [name]:
        raise ValueError(f"{name!r} is missing")


def _loop(content: list[str], pieces: list[tuple], filters: dict[str, Callable]) -> Render:
    found = re.fullmatch(r"(\w+)\s+in\s+(.*?)\s*", content[-1], re.S)
    if not found:
        raise ValueError(f"can't read the loop {content[-1]!r}")
    name, values = found[1], _evaluator(_Expression(found[2], filters).tree)
    body, end = _block(pieces, filters)
    _closed(end, "endfor")

    def render(names: dict, out: Output) -> None:
        items = values(names) or []
        for i, item in enumerate(items):
            body(names | {name: item, "loop": {"index0": i, "first": i == 0, "last": i == len(items) - 1}}, out)

    return render


def _choice(content: list[str], pieces: list[tuple], filters: dict[str, Callable]) -> Render:
    cases = []
    while content[0] in ("if", "elif"):
        tree = _Expression(content[1] if len(content) > 1 else "", filters).tree
        body, content = _block(pieces, filters)
        cases.append((tree, body))
        if not content:
            break
    if content == ["else"]:
        body, content = _block(pieces, filters)
        cases.append((("value", True), body))
    _closed(content, "endif")
    # Constant conditions are settled now.
    tests = [(_evaluator(tree), body) for tree, body in cases if tree[0] != "value" or tree[1]]

    def render(names: dict, out: Output) -> None:
        for test, body in tests:
            if test(names):
                return body(names, out)

    return render


def _generation(content: list[str], pieces: list[tuple], filters: dict[str, Callable]) -> Render:
    body, end = _block(pieces, filters)
    _closed(end, "endgeneration")

    def render(names: dict, out: Output) -> None:
        begin = out.length
        body(names, out)
        out.spans.append((begin, out.length))

    return render
