-- Every catalog bundle with its category, genre, sub-genre and life stage.
SELECT m.bundle, l.app_l1_name, l.app_l2_name, l.app_l3_name, s.lifestage_name
FROM app_master m
LEFT JOIN app_level l ON l.app_level_id = m.app_level_id
LEFT JOIN app_lifestage s ON s.app_lifestage_id = m.app_lifestage_id
