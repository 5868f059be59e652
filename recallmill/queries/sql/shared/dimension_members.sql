-- The members of the star schema with their fact rows. Their keys are hashes, which SQL cannot state.
SELECT dimension, member, count(*) AS fact_rows
FROM (SELECT recalling_firm AS firm, state, category, classification FROM {{recalls}})
UNPIVOT INCLUDE NULLS (member FOR dimension IN (firm, state, category, classification))
GROUP BY ALL
