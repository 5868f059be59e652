SELECT record_seq, recall_number, d.classification, days, fence_lo, fence_hi,
    if(days < fence_lo, 'low', 'high') AS side
FROM {{fenced_durations}} d JOIN raw_recalls USING (record_seq)
WHERE days NOT BETWEEN fence_lo AND fence_hi
