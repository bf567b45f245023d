"""Column expressions: pure, JVM-side building blocks with no actions."""
from meteolake.functions.keys import md5_key
from meteolake.functions.scaling import unit_scaled
from meteolake.functions.timecols import utc_parts, local_parts

__all__ = [
    "md5_key",
    "unit_scaled", "utc_parts", "local_parts",
]
