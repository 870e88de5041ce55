-- Presence flags of optional texts per successful answer (an empty text is present).
SELECT app_key, "timestamp",
       data.website IS NOT NULL AS has_website,
       data.about_the_game IS NOT NULL AS has_about_the_game,
       data.short_description IS NOT NULL AS has_short_description,
       data.detailed_description IS NOT NULL AS has_detailed_description
FROM store_responses WHERE success
