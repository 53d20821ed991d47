"""Model configuration that varies between warehouse deployments."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Options:
    """Configuration options for the models.

    ``strict`` raises on an unparseable date or number instead of converting it to null. ``handle_fixes`` maps
    known misspelled substrings in shipment handles to their corrections. Shipments from a sheet whose name
    contains ``product_level_sheet`` are reported by classified product instead of by raw item name.
    """

    strict: bool = False
    handle_fixes: Mapping[str, str] = field(default_factory=dict)
    product_level_sheet: str = "tavolix"
