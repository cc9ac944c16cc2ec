-- uses: stratified_folds
-- Each fold with the patients that its models train on.
SELECT other::INT AS fold, id FROM stratified_folds JOIN range(5) AS folds (other) ON fold <> other
