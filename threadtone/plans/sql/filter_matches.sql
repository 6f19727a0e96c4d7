-- uses: filter_values
-- Every pair of filter choices with the comments that fit it; a row of nulls if none does.
SELECT by_category.choice AS category_filter, by_label.choice AS label_filter, fitting.*
FROM filter_values AS by_category
JOIN filter_values AS by_label
    ON by_category.filter_name = 'category' AND by_label.filter_name = 'sentiment'
LEFT JOIN scored_comments AS fitting
    ON by_category.choice IN ('All', category) AND by_label.choice IN ('All', sentiment_label)
