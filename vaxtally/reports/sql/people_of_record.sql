(greatest(males, 0)::BIGINT + greatest(females, 0))
