"""Detect and redact personally identifiable information (PII).

Regex generators (``candidates``) extract candidate PII spans, which may overlap. Gradient-boosted
trees (``boosting``) score each span on format and context features, and calibrated thresholds
select the spans to redact (``model``). The trees are compiled to column expressions, so detection
and redaction run in a single pass over the documents without a shuffle (``redaction``).
"""

from tallyhouse.llm.pii.model import SpanModel, default_model, train
from tallyhouse.llm.pii.redaction import find_personal_data, redact

__all__ = ["SpanModel", "default_model", "find_personal_data", "redact", "train"]
