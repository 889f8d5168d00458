"""Publication plans: the shared results a report run computes once, and the order of its writes."""
