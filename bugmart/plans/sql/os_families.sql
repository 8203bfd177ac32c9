-- with: facts
-- The family of each operating system name in use.
SELECT DISTINCT os_name,
       CASE WHEN os_name IN ('unknown', '') THEN 'Unknown'
            WHEN regexp_matches(os_name, 'mac|os x|osx|darwin') THEN 'macOS'
            WHEN contains(os_name, 'win') THEN 'Windows'
            WHEN regexp_matches(os_name, 'linux|ubuntu|debian|fedora|suse|mint|gentoo|centos')
                THEN 'Linux'
            ELSE 'Other' END AS os_family
FROM facts
