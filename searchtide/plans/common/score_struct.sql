-- The column scores, a list or a map by slot, as a struct to unnest into ten columns.
{
    'score_1': scores[1], 'score_2': scores[2], 'score_3': scores[3], 'score_4': scores[4],
    'score_5': scores[5], 'score_6': scores[6], 'score_7': scores[7], 'score_8': scores[8],
    'score_9': scores[9], 'score_10': scores[10]
}
