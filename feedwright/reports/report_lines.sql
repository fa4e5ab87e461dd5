-- The reported recommenders in order, then the whole app.
SELECT *
FROM (
    VALUES
        (1, 'v_ctr2'), (2, 'v_lr_v1'), (3, 'welfare_v1'), (4, 'cartoon_v1'), (5, 'animation_v1'),
        (6, 'app')
) AS lines(place, name)
