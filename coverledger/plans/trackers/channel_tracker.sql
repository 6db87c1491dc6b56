-- The regional report under the channel director's code and name.
-- uses: director_tracker
SELECT 'CD0001' AS cd_code, 'ĐÀO THỬ MẪU' AS cd_name, * FROM director_tracker
