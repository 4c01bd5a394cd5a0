"""Convert scores to predicted baskets, and evaluate scores, baskets and submissions.

A *scored* table has one row per candidate with ``order_id``, ``product_id``, ``pred`` and, where ground truth is
needed, ``label``. The functions here accept scores from either a model or the frequency rule.
"""
