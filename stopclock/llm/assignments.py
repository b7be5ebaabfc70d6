"""Lexer for source code and configuration assignments that appear anywhere in a text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Limit the operand count and value length so that `a = a + a` cannot cause unbounded growth.
MAX_OPERANDS, MAX_VALUE_CHARS = 64, 4096

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      ^[ \t]*+(?:\#define|ENV|ARG|setenv)[ \t]++(?P<declared>{_NAME})[ \t]++(?!=)
    | <(?P<element>{_NAME})>
    | (?<![\w.-])-{{0,2}}(?P<name>{_NAME})["']?\]?[ \t]*+
      (?::[ \t]++(?P<annotation>[\w.&\[\]]++)[ \t]++(?==))?
      (?P<operator>:=|=>|\+=|=(?!=)|:(?!:|//))[ \t]*+
    """,
    re.VERBOSE | re.MULTILINE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
    (?:[\w.]*?(?:getenv|get|fetch)\(["'][\w.]++["'],[ \t]*+)?
    (?:
        [bfru]{0,2}(?P<quote>"{3}|'{3}|`)(?P<block>(?s:.*?))(?P=quote)
      | [bfru]{0,2}(?P<mark>["'])(?P<string>(?:\\.|(?!(?P=mark))[^\\\n])*+)(?P=mark)
      | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&?()\[\]{}<>])++)(?P<call>[(\[])?
    )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+\s*+|\.[ \t]*+(?=["'$]))|(?<=["'])[ \t]++(?=["'])"""
)
_REFERENCE = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)")

Span = tuple[int, int]


class Value(NamedTuple):
    """A constant's text, the literal spans in its own statement, and the spans inherited from referenced variables."""

    text: str = ""
    literals: tuple[Span, ...] = ()
    inherited: tuple[Span, ...] = ()
    quoted: bool = False

    def passed_on(self) -> "Value":
        return Value(self.text, (), self.literals + self.inherited, self.quoted)

    def followed_by(self, other: "Value") -> "Value":
        inherited = tuple(dict.fromkeys(self.inherited + other.inherited))[
            :MAX_OPERANDS
        ]
        text = (self.text + other.text)[:MAX_VALUE_CHARS]
        return Value(
            text, self.literals + other.literals, inherited, self.quoted or other.quoted
        )


def parse_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield (name, value) for each constant assignment in order, resolving references to earlier constants.

    Supports `=`, `:`, `:=`, `=>` and `+=` with plain, quoted, indexed or annotated names, plus `#define`, `ENV` and
    XML elements. Values may use quoted or unquoted literals, concatenation, `${name}` and lookup defaults.
    """
    constants: dict[str, Value] = {}
    pos = 0
    while target := _TARGET.search(text, pos):
        name = target["name"] or target["declared"] or target["element"]
        value, end = _parse_expression(text, target.end(), constants)
        # Scan inside quoted values too, since they may contain nested assignments (e.g. connection strings).
        pos = target.end() if value.quoted else end
        if target["operator"] == "+=":
            value = constants.get(name, Value()).followed_by(value)
        constants[name] = value.passed_on()
        if value.text:
            # `a: b = ...` is ambiguous: it may declare `a` with a type, or assign to `b` after a label.
            yield from (
                (candidate, value)
                for candidate in (name, target["annotation"])
                if candidate
            )


def _parse_expression(
    text: str, pos: int, constants: dict[str, Value]
) -> tuple[Value, int]:
    value = Value()
    for _ in range(MAX_OPERANDS):
        if _starts_assignment(text, pos) or not (operand := _OPERAND.match(text, pos)):
            break
        value = value.followed_by(_evaluate_operand(operand, constants))
        pos = operand.end()
        if not (concat_match := _CONCAT_OPERATOR.match(text, pos)):
            break
        pos = concat_match.end()
    return value, pos


def _starts_assignment(text: str, pos: int) -> bool:
    """Distinguish a nested assignment (`note: name = value`) from an unquoted value ending in Base64 padding."""
    target = _TARGET.match(text, pos)
    return bool(target) and text[target.end() : target.end() + 1] not in "=\r\n"


def _evaluate_operand(operand: re.Match, constants: dict[str, Value]) -> Value:
    group = next(
        name for name in ("block", "string", "bare") if operand[name] is not None
    )
    if operand["call"] or not operand[group]:
        return Value()
    if group == "bare" and operand[group] in constants:
        return constants[operand[group]]
    raw_text = operand[group]
    value, pos = Value(quoted=group != "bare"), 0
    for reference in _REFERENCE.finditer(raw_text):
        if (name := reference[1] or reference[2]) in constants:
            value = value.followed_by(Value(raw_text[pos : reference.start()]))
            pos = reference.end()
            value = value.followed_by(constants[name])
    literals = () if _REFERENCE.fullmatch(raw_text) else (operand.span(group),)
    return value.followed_by(Value(raw_text[pos:], literals))
