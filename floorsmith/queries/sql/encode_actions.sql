SELECT new_rows.*, action FROM new_rows LEFT JOIN action_vocab USING (upr)
