"""Near-duplicate detection using an inverted-index join on MinHash signature values."""

from marketframe.llm.minhash.dedup import drop_near_duplicates, near_duplicates
from marketframe.llm.minhash.signatures import MinHash

__all__ = ["MinHash", "drop_near_duplicates", "near_duplicates"]
