"""The chat template: turn delimiters, and escaping that prevents message text from being parsed as a delimiter.

``<s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]Hello?[/INST][ANSWER]Hi.</s>[ROLE]tool[/ROLE]42[/TURN]``
"""

import re

BEGIN, END = "<s>", "</s>"
ASSISTANT_ROLE = "assistant"
ROLE_DELIMITERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT_ROLE: ("[ANSWER]", END),
}
ROLE = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    BEGIN,
    ROLE,
    ROLE_END,
    TURN_END,
    *(delim for pair in ROLE_DELIMITERS.values() for delim in pair),
)

# Matches the position after a control string's first character, even if backslashes follow it.
_CONTROL_LOOKAROUND = "|".join(
    rf"(?<={re.escape(delim[0])})(?=\\*{re.escape(delim[1:])})"
    for delim in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?:{_CONTROL_LOOKAROUND})")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])(?:{_CONTROL_LOOKAROUND})\\")
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_START_DELIMITER = {start: role for role, (start, _) in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    r"""Escape each control string with a backslash: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def get_role_delimiters(role: str) -> tuple[str, str]:
    """Return a turn's start and end delimiters. Roles without dedicated delimiters are named in a ``[ROLE]`` tag."""
    return ROLE_DELIMITERS.get(role) or (f"{ROLE}{escape(role)}{ROLE_END}", TURN_END)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one unescaped ``(role, text)`` pair per turn."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns = []
    role = ""
    for delim, content in zip(parts[1::2], parts[2::2], strict=True):
        if delim == ROLE:
            role = unescape(content)
        elif delim == ROLE_END or delim in _ROLE_BY_START_DELIMITER:
            turns.append((_ROLE_BY_START_DELIMITER.get(delim, role), unescape(content)))
    return turns
