"""License notice detection: ``rules`` defines the signatures and ``scan`` applies them to documents."""

from tallyfold.llm.licenses.rules import BASE_RULES, RULES, Rule
from tallyfold.llm.licenses.scan import scan_licenses

__all__ = ["BASE_RULES", "RULES", "Rule", "scan_licenses"]
