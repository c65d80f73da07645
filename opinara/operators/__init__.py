"""Reusable DataFrame operators: de-duplication, commonest values, top k per group,
the write rules, dense id assignment and connected components."""
