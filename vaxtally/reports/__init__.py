"""The four campaign reports (zones, peak doses, boosters, suppliers) and their variations.

The reports do not deduplicate their input rows, and they match labels exactly.
"""
