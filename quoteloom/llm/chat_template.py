"""A chat template that round-trips losslessly for any turn content.

    <s>[SYS] Be brief. [/SYS][INST] Hello? [/INST][REPLY] Hello.</s>[ROLE] tool [/ROLE] 42</s>

Texts and roles are escaped by doubling backslashes and inserting a backslash after the first
character of each control token, so unescaped control tokens can only come from the template.
"""

import re
from collections.abc import Sequence

Turn = tuple[str, str]

_BOS_TOKEN = "<s>"
# The (prefix, suffix) that wraps the text of each standard role.
_ROLE_MARKERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
_CONTROL_TOKEN_REGEX = r"</?s>|\[/?(?:SYS|INST|REPLY|ROLE)\]"
_CONTROL_TOKEN_PATTERN = re.compile(f"({_CONTROL_TOKEN_REGEX})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def render(turns: Sequence[Turn]) -> str:
    """Render (role, text) turns as a single string."""
    segments = [_BOS_TOKEN]
    for role, text in turns:
        prefix, suffix = _ROLE_MARKERS.get(role) or (
            f"[ROLE] {escape(role)} [/ROLE] ",
            "</s>",
        )
        segments += [prefix, escape(text), suffix]
    return "".join(segments)


def parse(formatted: str) -> list[Turn]:
    """Parse a rendered conversation, or any run of complete turns, into (role, text) pairs."""
    role_by_marker = {
        prefix.strip(): role for role, (prefix, _) in _ROLE_MARKERS.items()
    }
    tokens = iter(_CONTROL_TOKEN_PATTERN.split(formatted.removeprefix(_BOS_TOKEN))[1:])
    turns = []
    for start_marker in tokens:
        role = role_by_marker.get(start_marker)
        if role is None:
            role, _ = unescape(next(tokens, "")[1:-1]), next(tokens, "")
        body, end_marker, _ = (next(tokens, "") for _ in range(3))
        turns.append((role, unescape(body[1:] if end_marker == "</s>" else body[1:-1])))
    if render(turns).removeprefix(_BOS_TOKEN) != formatted.removeprefix(_BOS_TOKEN):
        raise ValueError("this text was not rendered by the template")
    return turns


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    if "<" in text or "[" in text:
        return _CONTROL_TOKEN_PATTERN.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )
    return text


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)
