"""Parse, edit and render trainer config templates in protobuf text format."""

import re
from collections import deque
from collections.abc import Sequence

# A message is a list of (name, value) pairs, where each value is scalar text or a nested message.
Message = list[tuple[str, "str | Message"]]

_TOKEN_PATTERN = re.compile(
    r"""#.*|((?:(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*')\s*)+|[\w.+-]+|[^\s:,;])"""
)
_CLOSING_BRACKETS = {"{": "}", "<": ">"}


def parse_config(text: str) -> Message:
    """Parse a config, dropping comments and expanding lists into repeated fields."""
    tokens = deque(
        [*(token.strip() for token in _TOKEN_PATTERN.findall(text) if token), ""]
    )
    try:
        return _parse_message(tokens, "")
    except IndexError:
        raise ValueError("The template ends inside a field") from None


def set_field(message: Message, path: Sequence[str], value: str) -> Message:
    """Return a copy with ``path`` set to ``value``, keeping only the first of any repeated field on that path."""
    name, *subpath = path
    index = next(
        (i for i, field in enumerate(message) if field[0] == name), len(message)
    )
    child = message[index][1] if index < len(message) else []
    trailing_fields = [field for field in message[index:] if field[0] != name]
    return [
        *message[:index],
        (name, set_field(child, subpath, value) if subpath else value),
        *trailing_fields,
    ]


def render_config(message: Message, indent: str = "") -> str:
    """Render a message with one field per line, indented by two spaces per level."""
    return "".join(
        (
            f"{indent}{name}: {value}\n"
            if isinstance(value, str)
            else f"{indent}{name} {{\n{render_config(value, indent + '  ')}{indent}}}\n"
        )
        for name, value in message
    )


def field_pattern(path: Sequence[str]) -> str:
    """Build a regex that captures the value at ``path`` in a rendered config."""
    *blocks, name = path
    prefixes = (
        rf"^{'  ' * depth}{block} \{{\n(?:{'  ' * (depth + 1)}.*\n)*?"
        for depth, block in enumerate(blocks)
    )
    return rf"(?md){''.join(prefixes)}^{'  ' * len(blocks)}{name}: (.*)"


def _parse_message(tokens: deque, end_token: str) -> Message:
    fields = []
    while (name := tokens.popleft()) != end_token:
        if not name.isidentifier():
            raise ValueError(f"The template has {name!r} where a field should begin")
        if tokens[0] != "[":
            fields.append((name, _parse_value(tokens)))
            continue
        tokens.popleft()
        while tokens[0] != "]":
            fields.append((name, _parse_value(tokens)))
        tokens.popleft()
    return fields


def _parse_value(tokens: deque) -> "str | Message":
    token = tokens.popleft()
    return (
        _parse_message(tokens, _CLOSING_BRACKETS[token])
        if token in _CLOSING_BRACKETS
        else token
    )
