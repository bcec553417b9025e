WITH RECURSIVE walks(kind, wrong_name, reached, visited) AS (
    SELECT kind, wrong_name, right_name, [wrong_name] FROM name_fixes
    UNION ALL
    SELECT w.kind, w.wrong_name, f.right_name, list_append(visited, reached)
    FROM walks w JOIN name_fixes f ON f.kind = w.kind AND f.wrong_name = reached
    WHERE NOT list_contains(visited, reached))
SELECT kind, wrong_name,
       if(list_contains(visited, reached), NULL, reached) AS final_name,
       if(list_contains(visited, reached), NULL, len(visited))::INT AS hops,
       list_contains(visited, reached) AS in_loop
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY kind, wrong_name)
