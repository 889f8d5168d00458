coalesce(sum(greatest(males, 0)) FILTER (${reports/is_adult}), 0)::BIGINT AS total_males,
coalesce(sum(greatest(females, 0)) FILTER (${reports/is_adult}), 0)::BIGINT AS total_females
