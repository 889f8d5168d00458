list_sort(list_distinct(list(supplier)))
